"""Track the cleaning rules last used to write Silver, since the model must use the same rules."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from flatlake.plans.silver import DEFAULT_RULES, CleaningRules
from flatlake.sources.lake import Lake
from flatlake.sources.run_log import CommitLog


def _get_rules_log(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, Lake(root).state("silver", "rules"))


def get_active_rules(spark: SparkSession, root: str) -> CleaningRules:
    entry = _get_rules_log(spark, root).last()
    return CleaningRules.from_note(entry) if entry else DEFAULT_RULES


def record_rules(spark: SparkSession, root: str, rules: CleaningRules) -> None:
    if rules != get_active_rules(spark, root):
        _get_rules_log(spark, root).append(asdict(rules))
