"""Every text job runs on tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from churnscope.llm import (
    byte_repeats, decontaminate, fingerprints, html_text, infilling, manifest, near_duplicates, pieces, private_data, quality, sharding,
    toxicity, word_repeats,
)
from conftest import data_root

JOBS = [
    sharding.shard_documents, toxicity.toxicity_of_documents, quality.quality_of_documents, word_repeats.documents_without_repeats,
    near_duplicates.near_duplicates_of_documents, pieces.encoded_documents, fingerprints.fingerprints_of_documents,
    byte_repeats.documents_without_earlier_bytes, manifest.manifest_of_documents, infilling.infilling_of_documents,
    private_data.personal_data_in_documents,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_document_has_a_row(spark, job):
    folder = os.path.join(data_root(), "odd")
    assert job(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_pages_and_leaks(spark):
    folder = os.path.join(data_root(), "odd")
    assert html_text.main_text_of_pages(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert decontaminate.leaks_in_documents(spark, folder).where("score < 0.5").count() == 0
