"""Small synthetic corpora for tests."""

from functools import cache
from random import Random

from tokenizers import Tokenizer

from cohortgate.llm.encoding import get_tokenizer_path

BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")
PIECE_BPE = get_tokenizer_path("piece_bpe_32k.model")
WORD_BPE = get_tokenizer_path("word_bpe_49k.json")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "range size digest row score threshold spans weight rate topic length offset n count".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "tie",
    "tie",
    "it's  'done',\r\nisn't it . x　y é.é, ÷ 12,5.",
    "漢字だけの文章です。😀𝒜 \x00 ▁mark İi ǅ",
    "before <|endoftext|> after<|endoftext|>. <s> </s>!",
    "ab" * 3000,
]


def words(n_words, seed):
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouü"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def prose(n_words, seed):
    return " ".join(words(n_words, seed))


def make_edge_case_rows():
    """Return rows covering nulls, ties, a duplicate, a very long text, and sparse or null ids."""
    rows = [(7 * i - 20, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(1000 + i, prose(5 + 13 * i, i)) for i in range(30)]
    return [
        *rows,
        rows[-1],
        (2**62, prose(30_000, "long")),
        (None, "a row without an id"),
    ]


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))


def documents(spark, rows, schema="doc_id long, text string"):
    """Build an unordered DataFrame with extra columns that collide with internal column names."""
    df = spark.createDataFrame(rows, schema).repartition(3)
    return df.selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


@cache
def _tokenizer(path):
    return Tokenizer.from_file(path)


def reference_token_ids(text, path=BYTE_BPE):
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids
