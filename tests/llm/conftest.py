"""Sample corpus fixture for the text operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, load_sample_table

# Synthetic URLs on reserved example domains.
EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/1",
    "HTTPS://WWW.Example.ORG/es/",
    "https://example.org",
    "https://example.org?/es/",
    "https://É.example.org/ES/#/es/",
    "x://a.example.net/go://example.org/es/",
    "https://casino.example.net/Adult-Education?ads=1",
    "https://example.net/" + "long/" * 20_000,
)


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> str:
    """Create a data directory with the smallest sample tables, edge-case rows and one very long text."""
    long_text = "\n".join(generate_text(line_no % 2500, 15) for line_no in range(3000))
    extra_rows = {
        "documents": [
            {"doc_id": -1 - i, "text": text, "source": (None, "é", "Z")[i % 3]}
            for i, text in enumerate((*EDGE_CASE_TEXTS, long_text))
        ],
        "labels": [
            {"doc_id": -1, "quality": 0},
            {"doc_id": -2},
            {"doc_id": -99, "quality": 1},
        ],
        "pages": [
            {"page_id": -1 - i, "url": url} for i, url in enumerate(EDGE_CASE_URLS)
        ],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        sample = load_sample_table(name)
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)
