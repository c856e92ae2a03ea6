"""Synthetic edge-case inputs for the text operators."""

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "x",
    "  two  spaces   and three   ",
    "UPPER lower İstanbul STRAẞE ΟΔΟΣ ǅ",
    "é ́ é ﬁ Ａ b c d\x85e",
    "日本語のテキスト 한국어 текст 😀👍🏽 𝒳",
    "nul\x00inside \x1c\x1f control",
    "<s> </s> <unk> <0x0A> <|endoftext|> a<|startoftext|>b",
    "▁already ▁▁marked▁ ▁",
    'it\'s 12,345.67 $$$ !!! \\ "quoted"',
    "a" * 20_000,
    "long text of many words. " * 4_000,
]
