"""The two-site study against reference SQL."""

from __future__ import annotations

import os

import pytest

from cohortmine.plans import site_jobs
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_two_site_gene_study(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    found = spark_rows(site_jobs.two_site_gene_study(spark, folder))
    assert found
    assert_same_rows(found, duckdb_rows(folder, site_jobs.TWO_SITE_GENE_STUDY_SQL))
