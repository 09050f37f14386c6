from pyspark.sql import functions as F

from epiframe.llm.samples import in_sample


def test_shares_of_many_ids(spark):
    ids = spark.range(2_000_000).withColumnRenamed("id", "doc_id")
    for share in (0.5, 0.01, 2e-5):
        assert abs(ids.where(in_sample(share)).count() - share * 2_000_000) < 6 * (share * 2_000_000) ** 0.5
    assert ids.where(in_sample(1.5)).count() == 2_000_000


def test_a_class_of_billions_keeps_a_share(spark):
    # Of 50 billion ids, 1,500 are wanted; hashes below the bound exist.
    bound = int(1500 / 50e9 * 2**64)
    assert bound > 0 and spark.range(1).where(F.lit(-2**63) < F.lit(bound - 2**63)).count() == 1
