"""Send conversations to a language model from Spark executors.

The library does not include a client: the caller supplies a `ChatClient`, which Spark serialises to the executors.
"""

import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from weekglass.operators.ranking import top_n_per_group
from weekglass.sources.scratch import new_scratch_path, materialise_as_parquet
from weekglass.sources.store import Table

# Takes the message history, each {"role": ..., "content": ...}; returns (text, prompt tokens, completion tokens).
ChatClient = Callable[..., tuple[str | None, int | None, int | None]]
Batches = Iterator[pa.RecordBatch]

CALLS_PER_TASK = 16
WAVE_DEPTH = 4
TARGET_WAVE_SECONDS = 30
_WAVE_GROWTH_FACTOR = 8
_BUCKETS_PER_WAVE = 64
_BUCKETS_PER_PARTITION = 8
CALLS_SCHEMA = """
    call_key string, replied_at timestamp_ntz, raw_text string, latency_s double, prompt_tokens int,
    completion_tokens int, failure string
"""


@dataclass(frozen=True)
class Model:
    """A language model, defined by the name used in logs and a client that must be thread-safe.

    `parallel_calls` limits concurrent calls and defaults to 16 per cluster core. Responses are persisted after
    each wave of about `calls_per_wave` calls. If that is unset, the first wave is four times `parallel_calls`,
    and later waves are sized from recent throughput to take 30 seconds. `options` may hold extra keyword
    arguments for the client, such as a site's account, keyed by a subset of the columns that identify a call.
    """

    name: str
    chat: ChatClient
    parallel_calls: int | None = None
    calls_per_wave: int | None = None
    options: DataFrame | None = None

    def ask(
        self, conversations: DataFrame, target: str, *key_columns: str
    ) -> DataFrame:
        """Add the model's response for each row's `messages`. `key_columns` identify a row; the input is read once.

        Calls are billed and non-deterministic, so each wave is written to the model_calls table in `target`
        before the next starts, and stored responses are reused. An executor loss or an interrupted job
        therefore repeats at most one wave of calls. A call that raises does not affect the others: its
        row gets a `failure` instead of a response, and is retried the next time it is requested.
        """
        call_log = Table(
            conversations.sparkSession, target, "model_calls", CALLS_SCHEMA
        )
        request = F.struct(F.lit(self.name).alias("asked_of"), *key_columns, "messages")
        keyed_df = materialise_as_parquet(
            conversations.withColumn("call_key", F.sha2(F.to_json(request), 256)),
            "asked",
        )
        pending_df = keyed_df.join(
            call_log.read().where("failure IS NULL"), "call_key", "left_anti"
        )
        requests = pending_df.select("call_key", "messages", *key_columns)
        if self.options is not None:
            join_keys = [name for name in key_columns if name in self.options.columns]
            requests = requests.join(self.options.hint("merge"), join_keys, "left")
        self._call_in_waves(requests.drop(*key_columns), call_log)
        # Partially committed files from a killed job can appear later, giving one call a duplicate response.
        earliest_success_first = F.when(
            F.isnull("failure"), F.col("replied_at")
        ).asc_nulls_last()
        # Force a sort-merge join: prompts and responses compress so well that Spark would broadcast oversized tables.
        responses = keyed_df.join(call_log.read().hint("merge"), "call_key")
        deduplicated_df = top_n_per_group(
            responses, ["call_key"], [earliest_success_first, F.desc("replied_at")], 1
        )
        # Within one plan, Spark treats all scans of a directory as identical, even if files were added in between.
        return materialise_as_parquet(
            deduplicated_df.drop("call_key", "position"), "answered"
        )

    def _call_in_waves(self, requests: DataFrame, call_log: Table) -> None:
        """Hash the requests into buckets the size of the smallest wave, and process a range of buckets per wave."""
        spark = requests.sparkSession
        parallel_calls = (
            self.parallel_calls
            or CALLS_PER_TASK * spark.sparkContext.defaultParallelism
        )
        num_tasks = math.ceil(parallel_calls / CALLS_PER_TASK)
        num_buckets = math.ceil(
            requests.count() / (self.calls_per_wave or WAVE_DEPTH * parallel_calls)
        )
        if not num_buckets:
            return
        bucketed_df = requests.withColumn(
            "call_lot", F.pmod(F.xxhash64("call_key"), F.lit(num_buckets))
        )
        bucketed_df = bucketed_df.withColumn(
            "call_folder", F.expr(f"call_lot div {_BUCKETS_PER_PARTITION}")
        )
        queue = Table(
            spark,
            new_scratch_path(spark, "calls"),
            "queue",
            bucketed_df.schema,
            ("call_folder",),
        )
        queue.append(bucketed_df)
        batch_caller = _make_batch_caller(
            self.chat, parallel_calls // num_tasks, to_arrow_schema(call_log.schema)
        )
        for wave in iter_adaptive_waves(
            num_buckets, 1 if self.calls_per_wave else _BUCKETS_PER_WAVE
        ):
            pruned_df = queue.read_partitions(
                {bucket // _BUCKETS_PER_PARTITION for bucket in wave}
            )
            wave_df = pruned_df.where(
                F.col("call_lot").between(wave[0], wave[-1])
            ).drop("call_lot", "call_folder")
            call_log.append(
                wave_df.repartition(num_tasks).mapInArrow(batch_caller, call_log.schema)
            )


def iter_adaptive_waves(
    num_buckets: int, max_size: int, clock: Callable[[], float] = time.monotonic
) -> Iterator[range]:
    """Yield ranges covering all buckets, sizing each by how long the caller took to process the previous one.

    Each wave runs a Spark job and writes a set of files. For a fast model, that overhead far exceeds the call time.
    """
    offset, size = 0, 1
    while offset < num_buckets:
        start_time = clock()
        yield range(offset, min(offset + size, num_buckets))
        offset += size
        growth = TARGET_WAVE_SECONDS / max(
            clock() - start_time, TARGET_WAVE_SECONDS / _WAVE_GROWTH_FACTOR
        )
        size = max(1, min(int(size * growth), max_size))


def _make_batch_caller(
    client: ChatClient, num_threads: int, schema: pa.Schema
) -> Callable[[Batches], Batches]:
    """Build the mapInArrow function as a closure, so executors need the model client but not this package."""

    def call_model(
        call_key: str, messages: list[dict[str, str]], **options: object
    ) -> dict:
        start_time = time.monotonic()
        try:
            text, prompt_tokens, completion_tokens = client(messages, **options)
            result = {
                "raw_text": text,
                "prompt_tokens": prompt_tokens,
                "completion_tokens": completion_tokens,
            }
        except Exception as error:
            result = {"failure": repr(error)}
        timing = {
            "replied_at": time.time_ns() // 1000,
            "latency_s": time.monotonic() - start_time,
        }
        return {"call_key": call_key, **timing, **result}

    def process_batches(batches: Batches) -> Batches:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(lambda row: call_model(**row), batch.to_pylist())),
                    schema,
                )

    return process_batches


def opening(system_prompt: str, user_prompt: Column) -> Column:
    """Build the system and user messages that start a conversation."""
    return F.array(
        _build_message("system", F.lit(system_prompt)),
        _build_message("user", user_prompt),
    )


def append_feedback(error_message: Column) -> Column:
    """Append the model's raw_text and the validation feedback on it to a conversation's `messages`."""
    feedback = F.concat_ws(
        "\n",
        error_message,
        F.lit("Send the whole corrected JSON object and nothing else."),
    )
    return F.concat(
        "messages",
        F.array(
            _build_message("assistant", F.col("raw_text")),
            _build_message("user", feedback),
        ),
    )


def _build_message(role: str, content: Column) -> Column:
    return F.struct(
        F.lit(role).alias("role"), F.coalesce(content, F.lit("")).alias("content")
    )
