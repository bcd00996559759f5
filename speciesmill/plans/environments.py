"""Jobs that import and validate the variables of all deployment environments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.operators import settings
from speciesmill.session import cached, checkpoint, run_concurrently
from speciesmill.sources.catalog import Tables, read_table, repartition_if_small
from speciesmill.sources.sinks import Output


def _read_environments(spark: SparkSession, tables: Tables) -> DataFrame:
    return repartition_if_small(read_table(spark, tables, "environments"))


def _load_validation_results(spark: SparkSession, tables: Tables) -> DataFrame:
    return settings.validate_environments(_read_environments(spark, tables))


def config_import(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    *,
    exports: str | None = None,
) -> DataFrame:
    """Upsert each environment's secret store export into its variables.

    Exports are read from the `environments` table in the `exports` directory if given, otherwise in `tables`. They
    are merged into the output's `variables` table without deleting any variables. Documents that fail to parse are
    listed in `broken_documents`, and success and error counts are written to `import_counts`.
    """
    out = Output(spark, output)
    environments = _read_environments(spark, tables)
    if exports:
        secrets = read_table(spark, exports, "environments").drop("variables_json")
        environments = environments.drop("secret_json").join(
            secrets, "environment_id", "full"
        )
    existing_variables = out.latest(
        "variables", "environment_id bigint, name string, value string"
    )
    with cached(settings.parse_documents(environments)) as documents:
        variables, parse_errors = run_concurrently(
            spark,
            lambda: out.save(
                "variables", settings.merge_export(documents, existing_variables)
            ),
            lambda: out.save("broken_documents", settings.broken_documents(documents)),
        )
    actions = variables.select("action").union(parse_errors.select(F.lit("Error")))
    action_by_column = {"created": "Created", "updated": "Updated", "errors": "Error"}
    counts = (
        F.count_if(F.col("action") == action).alias(name)
        for name, action in action_by_column.items()
    )
    out.save("import_counts", actions.agg(*counts))
    return variables


def config_sync_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check whether each environment's variables match its secret store entries, without exposing values."""
    return settings.compare_export(
        settings.parse_documents(_read_environments(spark, tables))
    )


def environment_validation(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Validate each environment for training, and write `findings` and `valid_settings`."""
    out = Output(spark, output)
    validation_results = checkpoint(_load_validation_results(spark, tables))
    run_concurrently(
        spark,
        lambda: out.save("findings", settings.findings(validation_results)),
        lambda: out.save(
            "valid_settings", settings.get_valid_settings(validation_results)
        ),
    )
    return settings.verdicts(validation_results)


def config_findings(spark: SparkSession, tables: Tables) -> DataFrame:
    """List every missing, placeholder or invalid variable, with its severity and a short preview."""
    return settings.findings(_load_validation_results(spark, tables))


def config_resolved(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resolve each environment's typed training settings and tracking URI, falling back to defaults."""
    return _load_validation_results(spark, tables).drop("findings")
