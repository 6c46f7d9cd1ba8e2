"""Synthetic edge-case texts for tokenizer tests."""

from hypothesis import strategies as st

FRAGMENTS = [
    *("the", "The", "ing", "a", "s", "re", "ll", "'", "'s", "'re", "7", "42", "²", "½"),
    *(
        " ",
        " ",
        "  ",
        "      ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
    ),
    *("\u3000", "\u202f", "\u200b", ".", ",", "!!!!!!", "-", "<|", "|>", "</w>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "endoftext"),
    *("é", "e\u0301", "\u0323", "ß", "İ", "ΟΣ"),
    *("\u1100", "\u1161", "\u11a8", "世界", "🙂"),
]

TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)
