"""Generate a brief for each payload with a language model, retrying invalid responses with validation feedback."""

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.functions.text import NOT_SET, REDACTED_VALUES
from weekglass.jobs.chat import Model, append_feedback, opening
from weekglass.operators import replies
from weekglass.operators.briefs import (
    COST_COLUMN_TYPES,
    MAX_ATTEMPTS,
    RUN_KEY,
    resolve_runs,
)
from weekglass.operators.feedback import complaint_about
from weekglass.operators.validation import (
    PASSED,
    parse_draft_briefs,
    with_allowed_numbers,
    with_validation_results,
)
from weekglass.sources.archive import filter_valid_payloads
from weekglass.sources.schemas import BRIEF_REPLIES_SCHEMA
from weekglass.sources.scratch import materialise_as_parquet
from weekglass.sources.spread import spread
from weekglass.sources.store import Table


def build_system_prompt() -> str:
    """Build the system prompt, deriving the response format from the same constants that validation uses."""

    def build_section_template(section: str) -> str | list:
        if section not in replies.MAX_ITEMS:
            return "text"
        fields = replies.ITEM_FIELDS.get(section)
        return [
            (
                {
                    key: " | ".join(replies.VOCABULARIES.get(key, ["text"]))
                    for key in fields
                }
                if fields
                else "text"
            )
        ]

    template = json.dumps(
        {name: build_section_template(name) for name in replies.SECTIONS}
    )
    item_limits = ", ".join(
        f"{name} {replies.MIN_ITEMS.get(name, 0)}-{max_items}"
        for name, max_items in replies.MAX_ITEMS.items()
    )
    return "\n".join(
        [
            "The user sends one week of a web shop's figures as JSON. Turn it into a short, plain brief for a manager.",
            "Every number you write is checked against that JSON. Quote or round its numbers; never derive new ones.",
            "Start from the business as a whole, and mention a segment only where it moved differently.",
            "Offer causes as possibilities, and take occasions only from calendar_events.",
            f"Where check_tracking is true, add a caveat and give '{replies.TRACKING_OWNER}' an action to verify it.",
            f"{', '.join((NOT_SET, *REDACTED_VALUES))} stand for missing data, so no action may concern them.",
            f"Reply with one JSON object of this form: {template}",
            f"Items per list: {item_limits}.",
        ]
    )


def request_briefs(
    archive: DataFrame, model: Model, target: str, run_no: int = 1
) -> DataFrame:
    """Run a model on all valid payloads and return the resolved runs.

    Each attempt calls the model for the pending payloads, validates the responses, and appends any validation
    errors to the conversation as feedback. If a call raises, its payload ends as an 'error' run with the
    exception in call_failure; rerunning with the same run_no resumes from that point. Responses are also
    upserted into the brief_replies table in `target`, which is used for model evaluation.
    """
    conversations = with_allowed_numbers(filter_valid_payloads(archive)).select(
        "payload_id",
        F.lit(model.name).alias("model"),
        F.lit(run_no).alias("run_no"),
        "site_id",
        "week_start",
        "allowed",
        opening(build_system_prompt(), F.col("payload_json")).alias("messages"),
    )

    attempts = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        attempts.append(
            model.ask(conversations, target, *RUN_KEY).withColumn(
                "attempt", F.lit(attempt)
            )
        )
        if attempt < MAX_ATTEMPTS:
            validation_df = with_validation_results(
                parse_draft_briefs(spread(attempts[-1].filter("failure IS NULL")))
            )
            error_message = complaint_about(
                F.struct("outcome", "bad_fields", "invalid")
            )
            retry_df = validation_df.filter(F.col("outcome") != PASSED).withColumn(
                "messages", append_feedback(error_message)
            )
            conversations = retry_df.select(*conversations.columns)

    schema = f"{BRIEF_REPLIES_SCHEMA}, week_start date"
    response_log = Table(
        archive.sparkSession, target, "brief_replies.parquet", schema, ("week_start",)
    )
    all_attempts = reduce(DataFrame.unionByName, attempts)
    responses = all_attempts.filter("failure IS NULL").withColumn(
        "reply_id", F.xxhash64(*RUN_KEY, "attempt")
    )
    responses = responses.select(*response_log.schema.names)
    response_log.upsert_rows(responses, RUN_KEY)
    unanswered_runs = _find_unanswered_runs(attempts[0], responses)
    runs = resolve_runs(responses, archive).unionByName(
        unanswered_runs, allowMissingColumns=True
    )
    failures = all_attempts.filter("failure IS NOT NULL").selectExpr(
        "payload_id", "failure AS call_failure"
    )
    return runs.drop("call_failure").join(failures, "payload_id", "left")


def _find_unanswered_runs(first_attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the runs whose first call failed and which are therefore missing from the response log."""
    runs = first_attempts.join(responses, "payload_id", "left_anti").select(
        *RUN_KEY, "site_id", "week_start"
    )
    status_columns = {"status": F.lit("error"), "reason": F.lit("stopped")}
    return runs.withColumns(
        {**status_columns, **dict.fromkeys(("attempts", *COST_COLUMN_TYPES), F.lit(0))}
    )
