"""Tests that every job handles empty tables, null rows and duplicate rows."""

import pytest

from shelfcast.llm import plans
from shelfcast.llm.__main__ import JOBS
from shelfcast.llm.corpus import TABLE_COLUMNS
from shelfcast.sources.schemas import to_ddl
from tests.support import create_df

SAMPLE_ROW_BY_TABLE = {
    "documents": (1, "Rye bread.", "en", "web", 10),
    "labels": (1, 1),
    "embeddings": (1, [1.0, 2.0], 0),
    "pages": (1, "https://example.com/", "<p>Rye bread.</p>"),
}


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "null and repeated"])
def copies_and_folder(spark, request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in TABLE_COLUMNS.items():
        rows = [SAMPLE_ROW_BY_TABLE[name], ()] * request.param
        create_df(spark, to_ddl(columns), rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return request.param, str(data_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_expected_row_count(spark, copies_and_folder, job):
    num_copies, data_dir = copies_and_folder
    rows_per_copy = 1 if job is plans.document_fingerprints else 2
    assert len(job(spark, data_dir).collect()) == rows_per_copy * num_copies
