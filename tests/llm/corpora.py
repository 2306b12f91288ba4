"""Small test corpora. All texts and credentials are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string",
}

# Column names the operators use internally, added to the inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "doc",
    "root",
    "listed",
    "count",
    "kept",
    "spans",
    "matches",
    "rank",
    "item",
    "offset",
    "page",
    "host",
    "path",
    "words",
    "sketch",
    "pieces",
    "segments",
    "statistics",
    "shard",
    "size",
    "key",
)

_SYLLABLES = "ka lo mi ren tus é ba dor ni vel sa quo".split()
_STOP_WORDS = "the of and a to in is it".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        suffix = rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + suffix

    return " ".join(random_word() for _ in range(num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(_SYLLABLES, k=6))
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, and duplicate texts, IDs and rows."""
    benchmark_item = generate_text("item", 30)
    passage = generate_text("passage", 80)
    original = generate_text("original", 300)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "One\ttwo",
        "one two",
        "ÉCOLE \N{KELVIN SIGN} e\u0301 no\u00a0break 😀 <|endoftext|> it's \x00 \x1c\x85",
        "a" * 3000,
        "spam and eggs " * 400,
        generate_text("long", 150_000),
        original,
        original,
        original.upper(),
        apply_random_edits(original, 1, 3),
        apply_random_edits(original, 2, 60),
        *(
            f"{generate_text(n, 120)} {passage} {generate_text(-n, 150)}"
            for n in range(1, 5)
        ),
        f"{generate_text('before', 100)}\n{benchmark_item}\n{generate_text('after', 60)}",
        f"{generate_text('lines', 90)}\nsame line\n \n\nsame line\n \nsame line \nsame line",
        f"MIT license; the GNU General\nPublic-License, version 3 {generate_text('legal', 70)} cc_by CC BY",
        "apache licenses, émit license, M\u0130T License, cc cc by by",
        f"é😀 {generate_text('secret', 90)} token = \"{'0a1b' * 10}\" API_KEY:AKIA{'Q7' * 9} {generate_text(7, 50)}",
        "token=token: abcdefg passwd=short to\N{KELVIN SIGN}en=abcdefgh",
        " ".join(f"{word}$$$" for word in generate_text("junk", 90).split()),
        *(generate_text(f"clean{n}", 60 + 7 * n) for n in range(70)),
    ]
    rows = [
        (
            doc_id,
            text,
            [None, "en"][doc_id % 9 > 0],
            [None, "web"][doc_id % 7 > 0],
            len(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[-1],
        rows[21],
        (None, generate_text("anonymous", 80), "en", "web", None),
        (None, None, None, None, None),
        (40, generate_text("same id", 80), "en", "web", None),
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "http://example.com",
        "http://example.com?/en/",
        "HTTP://WWW.Example.COM/en/x#top",
        "http://m.www.example.com/en/",
        "http://wwww.example.com/en/a?b",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://example.com./en/",
        "https://net/fr/é😀\n",
        "a://b://x.net/es/",
        "?next=http://É.net/es/1",
        "file:///en/",
        "http://" + "a." * 3000 + "net/es/" + "x" * 50_000,
    ]
    return {
        "documents": rows,
        "benchmark": [
            (1, benchmark_item),
            (1, benchmark_item),
            (2, None),
            (3, ""),
            (None, passage),
            (4, "the of"),
        ],
        "labels": [
            (25, 0, 0),
            (8, 0, None),
            (9, None, 0),
            *((n, 1, 0) for n in range(26, 60)),
        ],
        "pages": [*enumerate(urls), (5, urls[5]), (5, urls[7]), (None, urls[7])],
    }


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet, with `CONFLICTING_COLUMNS` appended to its schema."""
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(f"{schema}, {extra_columns_ddl}", tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def stored_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))
