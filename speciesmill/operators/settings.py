"""Parse and validate each environment's variables, and merge secret store exports into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speciesmill.functions.documents import (
    parse_json_strict,
    quote_json_numbers,
    with_numbers_restored,
)
from speciesmill.functions.grades import truncate_preview
from speciesmill.functions.numbers import try_parse_double, try_parse_int
from speciesmill.sources.schemas import JSON_OBJECT_SCHEMA, SECRET_EXPORT_SCHEMA

# Variables required to provision a training cluster.
REQUIRED_VARIABLES = (
    "FOLDER_ID",
    "ZONE",
    "SUBNET_ID",
    "SECURITY_GROUP_ID",
    "SERVICE_ACCOUNT_ID",
    "BUCKET_NAME",
    "ACCESS_KEY",
    "SECRET_KEY",
)
PLACEHOLDER = "placeholder"
MIN_PUBLIC_KEY_LENGTH = 100

# Default training settings, used when the corresponding variable is not set.
DEFAULTS = {
    "NUM_CLASSES": 9,
    "IMAGE_SIZE": 224,
    "BATCH_SIZE": 32,
    "EPOCHS": 10,
    "LEARNING_RATE": 0.001,
}

# Setting name -> (predicate for accepted values, severity of a violation).
RANGE_CHECKS = {
    "NUM_CLASSES": (lambda value: value.between(2, 100), "warning"),
    "IMAGE_SIZE": (lambda value: value.isin(128, 160, 192, 224, 256), "warning"),
    "BATCH_SIZE": (lambda value: value.between(8, 128), "warning"),
    "EPOCHS": (lambda value: value >= 1, "error"),
}

TRACKING_PORT = 5000

_KNOWN_VARIABLES = (
    *REQUIRED_VARIABLES,
    "SSH_PUBLIC_KEY",
    "TRACKING_URI",
    "TRACKING_HOST",
    *DEFAULTS,
)


def _parse_variables() -> Column:
    return parse_json_strict(
        quote_json_numbers(F.col("variables_json")), JSON_OBJECT_SCHEMA
    )


def _non_null_entries(map_col: Column) -> Column:
    """Return the non-null entries of a parsed JSON object in order, preserving duplicate keys."""
    return F.filter(F.map_entries(map_col), lambda entry: entry["value"].isNotNull())


def _known_variables(environments: DataFrame) -> DataFrame:
    """Extract the known variables into a `text` struct of raw values and a `setting` struct of typed settings."""
    variables = environments.select(
        "environment_id", _parse_variables().alias("members")
    )
    reversed_entries = variables.select(
        "environment_id",
        F.reverse(_non_null_entries(F.col("members"))).alias("members"),
    ).select(
        "environment_id",
        F.col("members.key").alias("names"),
        F.transform("members.value", with_numbers_restored).alias("texts"),
    )
    raw_values = (
        F.get("texts", F.array_position("names", name).cast("int") - 1).alias(name)
        for name in _KNOWN_VARIABLES
    )

    def parse_setting(name: str) -> Column:
        raw_value = F.col("text")[name]
        default = DEFAULTS[name]
        parsed = (
            try_parse_int(raw_value)
            if isinstance(default, int)
            else try_parse_double(raw_value)
        )
        return F.when(raw_value.isNull(), default).otherwise(parsed).alias(name.lower())

    known_variables = reversed_entries.select(
        "environment_id", F.explode(F.array(F.struct(*raw_values))).alias("text")
    )
    return known_variables.withColumn(
        "setting", F.struct(*map(parse_setting, DEFAULTS))
    )


def _validate_variable(name: str) -> Column:
    """Return the variable's first rule violation as a struct, or null if it is valid."""
    raw_value = F.col("text")[name]
    rules = []
    if name in REQUIRED_VARIABLES:
        rules += [
            (raw_value.isNull(), "error", "missing"),
            (raw_value == "", "error", "empty"),
        ]
    if name in (*REQUIRED_VARIABLES, "TRACKING_URI"):
        rules.append((raw_value == PLACEHOLDER, "warning", "placeholder"))
    if name == "SSH_PUBLIC_KEY":
        rules.append(
            (
                raw_value.isNull() | (F.length(raw_value) < MIN_PUBLIC_KEY_LENGTH),
                "error",
                "short_key",
            )
        )
    if name in DEFAULTS:
        rules.append((F.col("setting")[name.lower()].isNull(), "error", "malformed"))
    if name in RANGE_CHECKS:
        is_in_range, severity = RANGE_CHECKS[name]
        rules.append((~is_in_range(F.col("setting")[name.lower()]), severity, "range"))

    def build_finding(severity: str, rule: str) -> Column:
        fields = {"name": name, "severity": severity, "rule": rule}
        return F.struct(
            *(F.lit(value).alias(field) for field, value in fields.items()),
            raw_value.alias("text"),
        )

    return F.coalesce(
        *(
            F.when(is_violated, build_finding(severity, rule))
            for is_violated, severity, rule in rules
        )
    )


def validate_environments(environments: DataFrame) -> DataFrame:
    """Return each environment's typed settings (null if malformed), `tracking_uri` and array of `findings`."""
    host = F.coalesce(F.nullif("text.TRACKING_HOST", F.lit("")), F.lit("localhost"))
    tracking_uri = F.coalesce(
        F.nullif("text.TRACKING_URI", F.lit("")),
        F.format_string(f"http://%s:{TRACKING_PORT}", host),
    )
    violations = F.array_compact(
        F.array(
            *(
                _validate_variable(name)
                for name in _KNOWN_VARIABLES
                if name != "TRACKING_HOST"
            )
        )
    )
    return _known_variables(environments).select(
        "environment_id",
        "setting.*",
        tracking_uri.alias("tracking_uri"),
        violations.alias("findings"),
    )


def _count_findings(severity: str) -> Column:
    return F.size(F.filter("findings", lambda finding: finding["severity"] == severity))


def passes_validation() -> Column:
    """Return whether a validated environment has no errors and can be used for training. Warnings are ignored."""
    return _count_findings("error") == 0


def findings(validation_results: DataFrame) -> DataFrame:
    exploded = validation_results.select("environment_id", F.inline("findings"))
    return exploded.withColumn("preview", truncate_preview(F.col("text"))).drop("text")


def verdicts(validation_results: DataFrame) -> DataFrame:
    counts = validation_results.select(
        "environment_id",
        _count_findings("error").alias("errors"),
        _count_findings("warning").alias("warnings"),
    )
    return counts.withColumn("passed", F.col("errors") == 0)


def get_valid_settings(validation_results: DataFrame) -> DataFrame:
    """Return the settings of environments with no validation errors."""
    return validation_results.filter(passes_validation()).drop("findings")


def parse_documents(environments: DataFrame) -> DataFrame:
    """Add the parsed `variables` and `export` columns, each null if its JSON is malformed or has the wrong schema."""
    # Entries are read as strings and parsed individually later. Prepend a space to JSON strings that start with "{"
    # so they are not mistaken for objects.
    export_json = F.regexp_replace(
        quote_json_numbers(F.col("secret_json")), r'([\[,]\s*")\{', "$1 {"
    )
    with_variables = environments.withColumn("variables", _parse_variables())
    return with_variables.withColumn(
        "export", parse_json_strict(export_json, SECRET_EXPORT_SCHEMA)
    )


def broken_documents(documents: DataFrame) -> DataFrame:
    """List non-null documents that failed to parse. They may contain secrets, so only their length is reported."""

    def build_parse_error(source_col: str, parsed_col: str) -> Column:
        error = F.struct(
            F.lit(source_col).alias("document"),
            F.length(source_col).alias("characters"),
        )
        return F.when(F.col(source_col).isNotNull() & F.col(parsed_col).isNull(), error)

    parse_errors = F.array_compact(
        F.array(
            build_parse_error("variables_json", "variables"),
            build_parse_error("secret_json", "export"),
        )
    )
    return documents.select("environment_id", F.inline(parse_errors))


def merge_export(
    documents: DataFrame, existing_variables: DataFrame | None = None
) -> DataFrame:
    """Upsert the export's entries and return every variable with its action: Created, Updated or Kept.

    `existing_variables` is the result of a previous merge; its values take precedence over the environment's own.
    """
    action = (
        F.when(F.col("new").isNull(), "Kept")
        .when(F.col("old").isNull(), "Created")
        .otherwise("Updated")
    )
    return (
        _old_and_new_values(documents, existing_variables)
        .select(
            "environment_id",
            "name",
            F.coalesce("new", "old").alias("value"),
            action.alias("action"),
        )
        .dropna(subset="value")
    )


def compare_export(documents: DataFrame) -> DataFrame:
    """Report whether each exported variable is in_sync, stale or missing in its environment. Values are omitted."""
    old, new = F.col("old"), F.col("new")
    state = (
        F.when(old.isNull(), "missing").when(old == new, "in_sync").otherwise("stale")
    )
    return (
        _old_and_new_values(documents)
        .filter(new.isNotNull())
        .select("environment_id", "name", state.alias("state"))
    )


def _old_and_new_values(
    documents: DataFrame, existing_variables: DataFrame | None = None
) -> DataFrame:
    """Return the last existing (`old`) and last exported (`new`) value per environment and variable name."""

    def build_candidate(
        name: Column, value: Column, position: Column, is_exported: bool
    ) -> Column:
        fields = {
            "name": name,
            "value": with_numbers_restored(value),
            "position": position,
            "exported": F.lit(is_exported),
        }
        return F.struct(*(column.alias(field) for field, column in fields.items()))

    def get_last_value(entry: Column, key: str) -> Column:
        return F.try_element_at(
            F.filter(entry, lambda field: field["key"] == key), F.lit(-1)
        )["value"]

    old = F.transform(
        _non_null_entries(F.col("variables")),
        lambda entry, i: build_candidate(entry["key"], entry["value"], i, False),
    )
    json_objects = F.filter("export.entries", lambda text: text.startswith("{"))
    new = F.transform(
        F.transform(
            json_objects,
            lambda text: _non_null_entries(F.from_json(text, JSON_OBJECT_SCHEMA)),
        ),
        lambda entry, i: build_candidate(
            with_numbers_restored(get_last_value(entry, "key")),
            get_last_value(entry, "text_value"),
            i,
            True,
        ),
    )
    is_exported = F.col("exported")
    candidates = documents.select(
        "environment_id", F.inline(F.flatten(F.array_compact(F.array(old, new))))
    ).filter(~is_exported | ((F.col("name") != "") & (F.col("value") != "")))
    if existing_variables is not None:
        max_position = F.lit(2**31 - 1)
        candidates = candidates.unionByName(
            existing_variables.withColumns(
                {"position": max_position, "exported": F.lit(False)}
            )
        )
    return candidates.groupBy("environment_id", "name").agg(
        F.max_by("value", F.when(~is_exported, F.col("position"))).alias("old"),
        F.max_by("value", F.when(is_exported, F.col("position"))).alias("new"),
    )
