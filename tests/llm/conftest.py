import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text

# Synthetic test data, including the addresses and numbers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two Words",
    "ÉCOLE Kelvin İstanbul no break \x1c \x85   😀 nul\0byte",
    "😀 cc by CC-BY cc\nby, All  Rights\tReserved; GENERAL public license é cc byé",
    "😀 a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 00000000000001.2.3.4 4111-1111 1111-1111 +1 (202) 555-0143. +12 34",
    "a b c d e\n\na b c d e\n \n \na b c d e\r\nf",
    "la " * 400,
    "x" * 70_000,
    "1 " * 20_000,
    "a." * 20_000 + "@" + "b." * 20_000,
    generate_text(0, 30_000),
    generate_text(0, 30_000),
]


@pytest.fixture(scope="session")
def corpus_dir(data_dirs, tmp_path_factory):
    """Write the smallest sample dataset plus edge-case documents, some with a null source or label."""
    output_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": 2**40 + i, "text": text, "source": None if i % 2 else "src1"}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "labels": [
            {"doc_id": 2**40},
            {"doc_id": 2**40 + 1, "quality": 0, "toxic": 0},
            {"doc_id": -1, "toxic": 1},
        ],
        "benchmark": [{"item_id": -1}, {"item_id": -2, "text": "one"}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{data_dirs['small']}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(corpus_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet")[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
