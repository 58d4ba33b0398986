"""Batch jobs for the assistant: audit logged turns and answer new questions with a language model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.jobs.briefs import read_published_briefs
from weekglass.jobs.chat import Model, append_feedback, opening
from weekglass.operators import assistant
from weekglass.operators.feedback import format_invalid_numbers_feedback
from weekglass.operators.lookups import TOOLS, resolve_weeks, load_tool_payloads
from weekglass.operators.ranking import collect_sorted_list
from weekglass.sources.inputs import read_input
from weekglass.sources.ledger import UpsertTable
from weekglass.sources.scratch import checkpoint, materialise_as_parquet
from weekglass.sources.store import Table

PLANNING_INSTRUCTIONS = "\n".join(
    [
        f"Pick up to {assistant.MAX_CALLS} lookups that would answer the question about a web shop.",
        *(f"{name}: {tool.purpose}" for name, tool in TOOLS.items()),
        f"Optional arguments: week (yyyy-MM-dd), {', '.join(assistant.FILTERS)}.",
        'Reply with one JSON object of this form: {"calls": [{"tool": "name", "args": {}}]}',
    ]
)
ANSWERING_INSTRUCTIONS = "\n".join(
    [
        "Answer the question briefly from the data that follows it, or say that the data can't answer it.",
        "Every number you write is checked against that data. Quote or round its numbers; never derive new ones.",
        "Where check_tracking is true, the figure may be a measuring fault.",
        f"Reply with one JSON object with the members {', '.join(assistant.ANSWER_FIELDS)}.",
    ]
)
NO_ANSWER_FEEDBACK = "Your reply held no JSON object with an answer."
_NUM_BUCKETS = 16
_WEEK_COLUMNS = ("first_week", "last_week", "week_start")
_WEEK_CONTEXT_TEMPLATE = "Saved weeks: %s to %s. Week on screen: %s."
ANSWERS_SCHEMA = f"{assistant.RESOLVED_TURNS_SCHEMA}, {', '.join(f'{name} date' for name in _WEEK_COLUMNS)}, call_failures map<int, string>"


def audit_turns(
    turns_df: DataFrame, archive_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Replay each turn's logged plan on the saved results, and accept only answers grounded in the retrieved data."""
    payloads_df = _materialize_saved_results(archive_df, published_df)
    return assistant.resolve_turns(
        turns_df, payloads_df, _look_up(turns_df, payloads_df)
    )


def audit_logged_turns(
    spark: SparkSession, source_dir: str, target_dir: str
) -> DataFrame:
    """Audit the turns in a data directory, and store each with its retrieved data."""
    turns_df = read_input(spark, source_dir, "assistant_turns")
    archive_df = read_input(spark, source_dir, "saved_payloads")
    audit_table = Table(
        spark, target_dir, "audited_turns", assistant.RESOLVED_TURNS_SCHEMA
    )
    audit_table.replace(
        audit_turns(turns_df, archive_df, read_published_briefs(spark, source_dir))
    )
    return audit_table.read()


def answer_with_model(
    questions_df: DataFrame,
    archive_df: DataFrame,
    published_df: DataFrame,
    model: Model,
    target_dir: str,
) -> DataFrame:
    """Use a model to plan lookups for each question and answer from their results, with one retry.

    `questions_df` has turn_id, site_id, selected_week and question. Each model call is keyed by turn_id and
    `step`: 0 for the plan, then 1 and 2 for the answer attempts. The result has the audit columns, plus the weeks
    given in the planning prompt and the error message of each failed call. It is upserted into the
    `answers` table in `target_dir` and returned.
    """
    payloads_df = _materialize_saved_results(archive_df, published_df)
    questions_df = questions_df.selectExpr(
        "turn_id", "site_id", "question", "selected_week", "selected_week AS week_text"
    )
    questions_df = materialise_as_parquet(
        assistant.with_available_week_range(
            resolve_weeks(questions_df, payloads_df), payloads_df
        ),
        "questions",
    )
    answerable_df = questions_df.filter("first_week IS NOT NULL")
    week_context = F.format_string(
        _WEEK_CONTEXT_TEMPLATE, *(F.col(name).cast("string") for name in _WEEK_COLUMNS)
    )
    question_prompt = F.concat_ws("\n", "question", week_context)

    def call_model(conversations_df: DataFrame, step: int) -> DataFrame:
        return model.ask(
            conversations_df.withColumn("step", F.lit(step)),
            target_dir,
            "turn_id",
            "step",
        )

    plans_df = call_model(
        answerable_df.withColumn(
            "messages", opening(PLANNING_INSTRUCTIONS, question_prompt)
        ),
        0,
    )
    answer_prompt = F.concat_ws(
        "\n",
        question_prompt,
        F.expr("transform(retrieved, call -> call.tool || ': ' || call.data)"),
    )
    retrieved_df = answerable_df.join(
        _look_up(plans_df.withColumnRenamed("raw_text", "plan_text"), payloads_df),
        "turn_id",
        "left",
    )
    lookup_cols = ("turn_id", "calls", "retrieved", "allowed")
    first_attempt_df = call_model(
        retrieved_df.select(
            *lookup_cols,
            opening(ANSWERING_INSTRUCTIONS, answer_prompt).alias("messages"),
        ),
        1,
    )
    retry_df = call_model(_build_retry_requests(first_attempt_df), 2)

    turns_df = questions_df.join(
        _build_transcripts(plans_df, first_attempt_df, retry_df), "turn_id", "left"
    )
    resolved_df = assistant.resolve_turns(
        turns_df, payloads_df, first_attempt_df.select(*lookup_cols)
    )
    answers_df = resolved_df.join(
        turns_df.select("turn_id", *_WEEK_COLUMNS, "call_failures"), "turn_id"
    )
    return _upsert_answers(answers_df, target_dir)


def get_answer_log(spark: SparkSession, target_dir: str) -> UpsertTable:
    """Return the table of answers written by `answer_with_model`, keyed by turn_id."""
    return UpsertTable(
        spark,
        target_dir,
        "answers",
        f"{ANSWERS_SCHEMA}, bucket int",
        ["turn_id"],
        ["bucket"],
    )


def _upsert_answers(answers_df: DataFrame, target_dir: str) -> DataFrame:
    """Upsert answers by turn_id and return the upserted rows."""
    answer_log = get_answer_log(answers_df.sparkSession, target_dir)
    return answer_log.upsert(
        answers_df.withColumn("bucket", F.pmod(F.hash("turn_id"), F.lit(_NUM_BUCKETS)))
    ).after.drop("bucket")


def _build_retry_requests(first_attempt_df: DataFrame) -> DataFrame:
    """Build retry requests: rejected answers get validation feedback, and failed calls are resent unchanged."""
    has_answer = F.isnotnull("said.answer")
    feedback = F.when(
        has_answer, format_invalid_numbers_feedback(F.col("invalid"))
    ).otherwise(NO_ANSWER_FEEDBACK)
    rejected_df = assistant.validate_answers(
        first_attempt_df.withColumn("answer_text", F.col("raw_text"))
    ).filter("error IS NOT NULL")
    messages = F.when(F.isnull("failure"), append_feedback(feedback)).otherwise(
        F.col("messages")
    )
    return rejected_df.select("turn_id", messages.alias("messages"))


def _build_transcripts(*step_dfs: DataFrame) -> DataFrame:
    calls_df = reduce(
        DataFrame.union,
        (df.select("turn_id", "step", "raw_text", "failure") for df in step_dfs),
    )
    reply_text = F.expr("if(failure IS NULL, coalesce(raw_text, ''), NULL)")
    failures = collect_sorted_list(
        F.struct("step", "failure"), "step", F.isnotnull("failure")
    )
    return calls_df.groupBy("turn_id").agg(
        collect_sorted_list(reply_text, "step", F.col("step") > 0).alias(
            "answer_texts"
        ),
        F.map_from_entries(failures).alias("call_failures"),
    )


def _materialize_saved_results(
    archive_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    return materialise_as_parquet(
        load_tool_payloads(archive_df, *TOOLS, published=published_df), "saved-results"
    )


def _look_up(turns_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    return assistant.run_calls(
        checkpoint(assistant.plan_calls(turns_df, payloads_df)), payloads_df
    )
