"""Texts made up to be awkward: empty, repeated, very long, or full of unusual characters."""

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one two three four five six seven eight nine ten eleven twelve",
    "one two three four five six seven eight nine ten eleven twelve",
    "One two three four five six seven eight nine ten eleven TWELVE",
    "Straße naïve   x\u0085y  two  spaces\n\nlines .,.. don't <|endoftext|> 12,345 \U0001f600",
    "İstanbul ΣΣ été \t tab\r\nend ",
    "long " * 9000 + "word",
]
