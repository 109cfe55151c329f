"""The named jobs answer for every row of small tables, odd rows included."""

import pytest

from catalogflow.llm import queries
from tests.conftest import data_dir

JOBS = {
    "token_positions": "documents",
    "token_ids": "documents", "near_vectors": "embeddings", "quality_scores": "documents", "piece_counts": "documents", "repeated_passages": "documents",
    "exact_copies": "documents", "toxicity_scores": "documents", "sampling_draws": "documents", "near_copies": "documents", "personal_data": "documents",
}


@pytest.mark.parametrize("job", JOBS)
def test_one_row_for_each(spark, job):
    folder = data_dir("odd")
    found = getattr(queries, job)(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/{JOBS[job]}.parquet").count()
