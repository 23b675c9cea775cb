"""Command-line settings and the size-checked broadcast."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from donorscore.__main__ import load_config, main
from donorscore.config import DEFAULT_CONFIG


def test_config_file_overrides_named_fields(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps(
            {
                "early_donor_cutoff": "2006-06-30",
                "closed_stages": ["Withdrawn", "Closed Lost"],
                "consecutive_year_bands": [[5, 9, 10], [10, None, 30]],
                "giving_years_offset": 0.4,
                "board_organization_id": "ORG-9",
            }
        )
    )
    cfg = load_config(str(path))
    assert cfg.early_donor_cutoff == date(2006, 6, 30)
    assert cfg.closed_stages == ("Withdrawn", "Closed Lost")
    assert cfg.consecutive_year_bands == ((5, 9, 10), (10, None, 30))
    assert cfg.giving_years_offset == Decimal("0.4")
    assert cfg.board_organization_id == "ORG-9"
    assert cfg.daf_points == DEFAULT_CONFIG.daf_points


def test_unknown_setting_is_refused(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps({"no_such_setting": 1}))
    with pytest.raises(KeyError):
        load_config(str(path))


def test_no_config_means_defaults():
    assert load_config(None) == DEFAULT_CONFIG


def test_score_command_publishes_an_export(spark, sf0001, tmp_path):
    out = tmp_path / "scores"
    main(["score", "--sources", sf0001, "--out", str(out), "--snapshot-root", str(tmp_path / "snap"), "--single-file"])
    exports = list(out.glob("v-*/part-*.csv"))
    assert len(exports) == 1
    lines = exports[0].read_text(encoding="utf-8").splitlines()
    assert lines[0] == "AccountId,Score" and len(lines) > 1


def test_report_command_writes_a_csv(spark, sf0001, tmp_path):
    out = tmp_path / "report"
    main(["report", "top-prospects", "--sources", sf0001, "--out", str(out)])
    lines = next(out.glob("v-*/part-*.csv")).read_text(encoding="utf-8").splitlines()
    assert lines[0] == "billing_state_code,rank,account_id,score" and len(lines) > 1


def test_report_follows_the_config(spark, sf0001, tmp_path):
    settings = tmp_path / "settings.json"
    settings.write_text('{"stock_gift_points": 500}', encoding="utf-8")
    main(["--config", str(settings), "report", "score-distribution", "--sources", sf0001, "--out", str(tmp_path / "report")])
    lines = next((tmp_path / "report").glob("v-*/part-*.csv")).read_text(encoding="utf-8").splitlines()
    assert max(int(line.split(",")[0]) for line in lines[1:]) > 400
