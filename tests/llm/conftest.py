import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import TABLES, generate_text, replace_random_words

# Synthetic texts and URLs that exercise boundary conditions.
EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\v\f", "a", "A", "É", "é", "İstanbul ΟΔΟΣ"),
    *("a\0b c\x1cd e\xa0f\u2028g", "🚋 <|endoftext|> it's"),
    *(
        "MIT License mit-license",
        "general\npublic_LICENSE; Apache  license",
        "mit licensed émit license",
        "x" * 70_000,
    ),
    *(
        generate_text(1, 200),
        generate_text(1, 200).upper(),
        replace_random_words(generate_text(1, 200), 2),
        generate_text(2, 30_000),
        "one two three four",
    ),
    *(
        "one two three four five",
        "one  two three four five\n",
        f"{generate_text(3, 50)} {generate_text(4, 30)} {generate_text(5, 50)}",
    ),
]
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com/",
        "http://a.com",
        "HTTP://WWW.Example.COM/en/x",
        "x://net/es",
    ),
    *(
        "http://awww.example.com/en/",
        "http://example.com/EN/",
        "http://a.net?/es/",
        "http://a.net/fr/?u=http://b.com/",
    ),
    *(
        "http://example.com:80/en/",
        "http://É.net/es/a b\r\nc",
        "http://internet/es/",
        "http://a.org/#/en/",
    ),
]


@pytest.fixture(scope="session")
def odd_corpus(sample_dir, tmp_path_factory) -> str:
    sources = ["b", "B", None, "é", "", "a", "a", "a"]
    rows_by_table = {
        "documents": [
            (n - 3, text, None, sources[n % 8], None)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            (n, url, EDGE_CASE_TEXTS[n % 14]) for n, url in enumerate(EDGE_CASE_URLS)
        ],
        "labels": [(n, None, (0, 1, None)[n % 3]) for n in range(30)],
        "benchmark": [(0, None), (1, ""), (2, "a"), (None, generate_text(4, 30))],
    }
    return _write(rows_by_table, sample_dir, tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    return _write(
        dict.fromkeys(TABLES, []), sample_dir, tmp_path_factory.mktemp("empty-corpus")
    )


def _write(rows_by_table: dict[str, list[tuple]], sample_dir: str, folder) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows_by_table[name]], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
