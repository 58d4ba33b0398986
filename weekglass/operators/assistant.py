"""Run the assistant's two steps in batch: execute planned tool calls, then validate answers against the results.

A *turn* is one question, with the model's raw plan_text and its raw answer_texts in order. The model
has no direct table access and may only quote numbers returned by its tool calls.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions import json_text
from weekglass.functions.numbers import extract_allowed_numbers
from weekglass.functions.once import with_pushdown_barrier
from weekglass.operators.joins import join_hot_keys
from weekglass.operators.lookups import TOOLS, is_tool_request, resolve_weeks
from weekglass.operators.ranking import collect_sorted_list
from weekglass.operators.replies import extract_json_objects
from weekglass.operators.validation import (
    count_claims,
    find_invalid_numbers,
    extract_numeric_passages,
)
from weekglass.sources.scratch import checkpoint_concurrently

MAX_CALLS = 3
MAX_ANSWERS = 2
MAX_REPORTED_NUMBERS = 6
FILTERS = ("severity", "dimension", "direction")
ANSWER_FIELDS = (
    "answer",
    "evidence",
    "likely_drivers",
    "recommended_action",
    "data_used",
)
RESOLVED_TURNS_SCHEMA = """
    turn_id bigint, status string, calls int, attempts int, answer string, numbers_checked bigint,
    evidence array<string>, likely_drivers array<string>, recommended_action array<string>,
    data_used array<string>, first_error string, second_error string,
    retrieved array<struct<tool: string, week_start: date, data: string>>
"""

# Fallback tool calls for when the model's plan is unusable. A null week means the selected week.
DEFAULT_CALLS = (
    '{"tool": "get_week_kpis"}',
    '{"tool": "get_anomalies", "args": {"week": null}}',
)

# Columns that only identify a result row. They are excluded from the numbers an answer may quote.
_ADDRESS_COLUMNS = ("request_id", "position", "path", "week_start")


def plan_calls(turns: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the valid tool calls among the first three in each plan, as requests with resolved weeks.

    week_start is null for a call that spans all weeks. Calls for sites without payloads are dropped.
    """
    plans = extract_json_objects(
        turns.select("turn_id", "site_id", "selected_week", "plan_text"), "plan_text"
    )
    plans = plans.withColumn(
        "planned",
        json_text.as_array(json_text.as_struct("marked_object", ["calls"])["calls"]),
    )
    defaults = F.array(*(json_text.mark(F.lit(call)) for call in DEFAULT_CALLS))
    selected_calls = F.when(
        F.array_size("planned") > 0, F.slice("planned", 1, MAX_CALLS)
    ).otherwise(defaults)
    parsed_calls = F.transform(
        selected_calls, lambda call: json_text.as_struct(call, ["tool", "args"])
    )
    calls = (
        plans.select(
            "turn_id",
            "site_id",
            "selected_week",
            F.posexplode(parsed_calls).alias("place", "call"),
        )
        .withColumns(
            {
                "tool": json_text.as_string("call.tool"),
                "args": json_text.as_struct("call.args", ["week", *FILTERS]),
            }
        )
        .filter(F.col("tool").isin(*TOOLS))
    )
    has_week_arg = F.array_contains(
        json_text.member_names("call.args"), "week"
    ).eqNullSafe(True)
    requests = calls.select(
        "turn_id",
        (F.col("place") + 1).alias("position"),
        "tool",
        "site_id",
        F.coalesce(_non_empty_string("args.week"), "selected_week").alias("week_text"),
        (
            is_tool_request("get_revenue_trend")
            | (is_tool_request("get_anomalies") & ~has_week_arg)
        ).alias("all_weeks"),
        *(_non_empty_string(f"args.{name}").alias(name) for name in FILTERS),
    )
    return (
        resolve_weeks(requests, payloads)
        .filter("payload_id IS NOT NULL")
        .selectExpr(
            "turn_id",
            "position",
            "tool",
            "if(all_weeks, NULL, week_start) AS week_start",
            *FILTERS,
            "site_id",
            "if(all_weeks, NULL, payload_id) AS payload_id",
        )
    )


def _non_empty_string(field: str) -> Column:
    return F.nullif(json_text.as_string(field), F.lit(""))


def run_calls(calls: DataFrame, payloads: DataFrame) -> DataFrame:
    """Execute tool calls and return each turn's `calls` count, `retrieved` data and `allowed` numbers.

    Requests are deduplicated across turns. Each request's result rows are collected into one JSON string; they
    come from a single payload, or are one row per week of a site. Both inputs are read once per tool.
    """
    request_key = F.struct(
        "tool",
        "site_id",
        "payload_id",
        F.col("week_start").cast("string").alias("week_text"),
        *FILTERS,
    )
    calls = calls.withColumn("request_id", request_key)

    def run_tool(tool: str) -> DataFrame:
        requests = (
            calls.filter(is_tool_request(tool))
            .select("request_id")
            .distinct()
            .select("request_id", "request_id.*")
        )
        return _serialize_results(TOOLS[tool].answer(requests, payloads))

    tool_results = checkpoint_concurrently(
        calls.sparkSession, *(partial(run_tool, tool) for tool in TOOLS)
    )
    results = (
        reduce(DataFrame.unionByName, tool_results)
        .groupBy("request_id")
        .agg(collect_sorted_list(F.struct("row", "figures"), "place").alias("rows"))
        .select(
            "request_id",
            _to_json_array("rows.row").alias("data"),
            _to_json_array("rows.figures").alias("figures"),
        )
        .select(
            "request_id", "data", extract_allowed_numbers("figures").alias("allowed")
        )
    )
    retrieved = F.struct(
        "tool", "week_start", F.coalesce("data", F.lit("[]")).alias("data")
    )
    return (
        join_hot_keys(calls, results, "request_id", "left")
        .groupBy("turn_id")
        .agg(
            F.count("*").cast("int").alias("calls"),
            collect_sorted_list(retrieved, "position").alias("retrieved"),
            F.flatten(F.collect_list("allowed")).alias("allowed"),
        )
    )


def _serialize_results(results: DataFrame) -> DataFrame:
    row = F.struct(*(name for name in results.columns if name != "request_id"))
    figures = F.struct(
        *(name for name in results.columns if name not in _ADDRESS_COLUMNS)
    )
    position = F.col("position") if "position" in results.columns else F.lit(0)
    return results.select(
        "request_id",
        position.alias("place"),
        F.to_json(row).alias("row"),
        F.to_json(figures).alias("figures"),
    )


def _to_json_array(column: str) -> Column:
    return F.concat(F.lit("["), F.array_join(column, ","), F.lit("]"))


def validate_answers(answers: DataFrame) -> DataFrame:
    """Validate each answer_text against its `allowed` numbers, adding `said`, `invalid` and `error` columns.

    `said` holds the parsed answer, the strings from the other fields and numbers_checked. A null answer_text
    means the model call failed.
    """
    objects = extract_json_objects(answers, "answer_text")
    parsed = objects.withColumn(
        "members", json_text.as_struct("marked_object", ANSWER_FIELDS)
    )
    strings = with_pushdown_barrier(
        parsed, "strings", F.array(*map(_extract_field_strings, ANSWER_FIELDS))
    )
    passages = with_pushdown_barrier(
        strings, "passages", extract_numeric_passages(F.flatten("strings"))
    )
    validated = with_pushdown_barrier(
        passages,
        "invalid",
        find_invalid_numbers(F.col("passages"), F.coalesce("allowed", F.array())),
    )
    answer = _non_empty_string("members.answer")
    other_fields = (
        F.col("strings")[index]["text"].alias(name)
        for index, name in enumerate(ANSWER_FIELDS)
        if index
    )
    response = F.struct(
        answer.alias("answer"),
        count_claims(F.col("passages")).alias("numbers_checked"),
        *other_fields,
    )
    unverified = F.array_join(F.slice("invalid.token", 1, MAX_REPORTED_NUMBERS), ", ")
    error = (
        F.when(F.isnull("answer_text"), "call failed")
        .when(F.col("json_status") != "ok", "no object")
        .when(answer.isNull(), "empty answer")
        .when(
            F.array_size("invalid") > 0,
            F.concat(F.lit("unverified numbers: "), unverified),
        )
    )
    return validated.select(
        *answers.columns, response.alias("said"), "invalid", error.alias("error")
    )


def _extract_field_strings(name: str) -> Column:
    field = F.col(f"members.{name}")
    strings = F.when(
        json_text.is_string(field), F.array(json_text.as_string(field))
    ).otherwise(json_text.extract_json_strings(json_text.unmark(field)))
    return F.transform(
        F.coalesce(strings, F.array()),
        lambda text: F.struct(F.lit(name).alias("path"), text.alias("text")),
    )


def with_available_week_range(turns: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add first_week and last_week for each turn's site. Both are null if the site has no payloads."""
    week_ranges = payloads.groupBy("site_id").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week")
    )
    return join_hot_keys(turns, week_ranges, "site_id", "left")


def resolve_turns(
    turns: DataFrame, payloads: DataFrame, call_results: DataFrame
) -> DataFrame:
    """Determine the outcome of each turn from the output of `run_calls`.

    status is 'answered' if an answer passes validation (the first to pass is used), 'data_only' if none
    does (the user is shown the retrieved data instead), and 'no_data' if the site has no payloads.
    first_error and second_error hold the rejection reason for each attempt.
    """
    attempts = F.expr(f"if(has_data, slice(answer_texts, 1, {MAX_ANSWERS}), NULL)")
    answers = (
        with_available_week_range(
            turns.select("turn_id", "site_id", "answer_texts"), payloads
        )
        .withColumn("has_data", F.isnotnull("first_week"))
        .join(call_results, "turn_id", "left")
        .select(
            "turn_id",
            "has_data",
            "calls",
            "retrieved",
            "allowed",
            F.posexplode_outer(attempts).alias("place", "answer_text"),
        )
    )
    valid_answer_sql = "if(error IS NULL, struct(place + 1 AS attempts, said), NULL)"
    return (
        validate_answers(answers)
        .groupBy("turn_id", "has_data", "calls")
        .agg(
            F.min(F.expr(valid_answer_sql)).alias("accepted"),
            F.count("place").alias("tried"),
            F.expr("max(if(place = 0, error, NULL)) AS first_error"),
            F.expr("max(if(place = 1, error, NULL)) AS second_error"),
            F.first("retrieved").alias("retrieved"),
        )
        .selectExpr(
            "turn_id",
            """CASE WHEN NOT has_data THEN 'no_data'
                    WHEN accepted IS NULL THEN 'data_only'
                    ELSE 'answered' END AS status""",
            "zeroifnull(calls) AS calls",
            "coalesce(accepted.attempts, int(tried)) AS attempts",
            "accepted.said.*",
            "first_error",
            "if(first_error IS NULL, NULL, second_error) AS second_error",
            "coalesce(retrieved, array()) AS retrieved",
        )
    )
