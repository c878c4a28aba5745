"""Rebuild every layer downstream of Bronze in a single resumable run."""

from pyspark.sql import DataFrame, SparkSession

from flatlake.jobs import gold, ingest
from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.sources import bronze_files
from flatlake.sources.lake import Lake
from flatlake.sources.run_log import StageLog


def rebuild_lake(
    spark: SparkSession,
    root: str,
    run_id: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild Silver, Gold and the exports from all Bronze files; return the yield export.

    Restarting with the same ``run_id`` skips completed layers. The id defaults to a fingerprint of
    the Bronze files, so any new input starts a new rebuild. Pass a new id to force a rebuild from
    unchanged files, e.g. after changing the cleaning rules.
    """
    lake = Lake(root)
    run_id = run_id or bronze_files.fingerprint_files(
        spark, bronze_files.find_files(spark, lake.bronze)
    )

    def build_and_validate_gold() -> None:
        gold.build_gold(spark, root)
        gold.check_sale_gold(spark, root)

    stage_log = StageLog(spark, lake.run("rebuild", run_id))
    stage_log.run("silver", lambda: ingest.clean_files(spark, root, rules=rules))
    stage_log.run("gold", build_and_validate_gold)
    return gold.read_export(spark, root, gold.YIELD_TABLE)
