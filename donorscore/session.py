"""Spark session settings and the shared work folder.

Jobs that write (exports, snapshots, stream state) put their files under the folder the cluster
names in ``spark.checkpoint.dir``: a shared file system every executor and the driver can reach.
Only a local session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings the scoring jobs are tuned for; values passed to ``build_session`` take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Batch jobs: no web UI; stage and task times go to the event log when one is configured.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "donorscore", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's written tables.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the context). When neither is
    set and the session is local, a new scratch folder is made and registered as the checkpoint
    folder; on a cluster the setting is required, since a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    local = tempfile.mkdtemp(prefix="donorscore-")
    if context is None:
        return local
    context.setCheckpointDir(local)
    return context.getCheckpointDir().rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (a remote client)."""
    try:
        return spark.sparkContext
    except (AttributeError, PySparkNotImplementedError):
        return None


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """A folder under the work folder for ``job`` run over ``source_dir``.

    Keyed by the source location, so a rerun over the same sources resumes its own state and
    output, and runs over different sources never mix.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{tag}"
