"""Builders for small test corpora. All texts, pages and URLs are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

# Maps each synthetic language to its stop words and the syllables used to generate its other words.
LANGUAGES = {
    "en": ("the of and to in is it that", "th er on an re ing ed nd ha at en es"),
    "de": (
        "der die und ein zu den das mit",
        "sch ung keit ver ge ä ü ß ach pf lich ie",
    ),
    "ru": ("и в не на что он как по", "ст но то ен ов ни ра во ко ль ый ия"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ ſ\u00a0no\u2003break\u0085next",
    "nul\0byte 😀😀 日本語のテキスト e\u0301 <|endoftext|> it's we'll",
    "12 345 !!! ... #*$%&|<>",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "word " * 300,
    "x" * 3000,
]


def generate_text(seed, n_words=150, lang="en"):
    rng = random.Random(seed)
    stop_words, syllables = map(str.split, LANGUAGES[lang])
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.4
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, rows, schema="documents", partitions=3):
    return spark.createDataFrame(make_arrow_table(rows, schema)).repartition(partitions)


def documents(spark, texts, lang="en"):
    return table(spark, [(doc_id, text, lang) for doc_id, text in enumerate(texts)])


def with_clashing_columns(df, *names):
    """Add columns that collide with the operators' temporary columns, using an unhashable, unorderable map type."""
    default_names = (
        "id",
        "value",
        "content",
        "ordinal",
        "tie",
        "group",
        "carried_0",
        "_salt",
        "a.b",
    )
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in (*default_names, *names)}
    )


def records(df, *sort_columns):
    return df.orderBy(*sort_columns).toArrow().to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_corpus(folder, **rows):
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(rows.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_corpus():
    """Build a three-language corpus with nulls in every column, duplicate rows, IDs and texts, and a very long text."""
    langs = list(LANGUAGES)
    texts = [
        (generate_text(i, 20 + 7 * i, langs[i % 3]), langs[i % 3]) for i in range(45)
    ]
    benchmark = [
        (10, generate_text("a", 40)),
        (9, generate_text("b", 13)),
        (100, "Two words"),
    ]
    benchmark += [(9, generate_text("c", 20)), (None, generate_text("d", 15))]
    texts += [
        (f"{generate_text(item_id, 30)} {text.upper()}", "en")
        for item_id, text in benchmark
    ]
    texts += [
        (text, "en")
        for text in [
            *EDGE_CASE_TEXTS,
            generate_text("long", 60_000),
            *[generate_text("copy")] * 20,
        ]
    ]
    docs = [
        (3 * i, text, lang, "web", len(text or ""))
        for i, (text, lang) in enumerate(texts)
    ]
    docs += [
        docs[7],
        docs[7],
        (3, generate_text("same id")),
        (None, generate_text("no id"), "en"),
        (None, None),
        (-5, generate_text("minus")),
    ]

    hosts = "example.net WWW.Example.NET badexample.net example.com a.b.example.org net x.net:80 é.org".split()
    urls = [
        f"https://{host}{path}"
        for host in hosts
        for path in ("", "/", "/en", "/en/x?q=/de/", "/de/#top", "/fr/é")
    ]
    urls += [None, "", "example.net/en/", "://", "a://b://example.net/en/"]
    urls += ["http://x.net?/en/", "http://y.net/a b\r\nc"]
    bodies = [
        None,
        "",
        "<p>same</p>",
        "WARC/1.1\r\n\r\n",
        generate_text("page", 40_000),
    ]
    bodies += [f"<p>{text}</p>" for text in EDGE_CASE_TEXTS]
    pages = [(i, url, bodies[i % len(bodies)]) for i, url in enumerate(urls)]
    pages += [
        pages[-1],
        pages[-1],
        pages[2],
        (None, urls[3], "<p>no id</p>"),
        (None, urls[4], "<p>same</p>"),
    ]
    return {
        "documents": docs,
        "pages": pages,
        "benchmark": [*benchmark, (11, None), (12, " ... ")],
    }
