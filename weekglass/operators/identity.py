"""Identity resolution: cookies linked directly or transitively by signed-in accounts map to one person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.operators.graph import connected_components
from weekglass.operators.joins import join_hot_keys
from weekglass.sources.scratch import materialise_as_parquet


def stitch_identities(events: DataFrame) -> DataFrame:
    """Map each cookie to a person_key (its component's minimum cookie), with per-person cookie and account counts."""
    identifiers = materialise_as_parquet(
        events.filter("user_pseudo_id IS NOT NULL")
        .selectExpr("user_pseudo_id AS cookie", "nullif(user_id, '') AS account")
        .distinct(),
        "sightings",
    )
    links = identifiers.filter("account IS NOT NULL")
    # Connect each cookie to its account's minimum cookie, giving one edge per link instead of all pairs.
    min_cookies = links.groupBy("account").agg(F.min("cookie").alias("anchor"))
    edges = join_hot_keys(links, min_cookies, "account").select("cookie", "anchor")
    account_counts = min_cookies.groupBy(F.col("anchor").alias("cookie")).count()

    members = materialise_as_parquet(
        identifiers.select("cookie")
        .distinct()
        .join(connected_components(edges).toDF("cookie", "component"), "cookie", "left")
        .join(account_counts, "cookie", "left")
        .selectExpr(
            "cookie",
            "coalesce(component, cookie) AS component",
            "zeroifnull(count) AS anchored_accounts",
        ),
        "members",
    )
    people = members.groupBy("component").agg(
        F.min("cookie").alias("person_key"),
        F.count("*").alias("cookies"),
        F.sum("anchored_accounts").alias("accounts"),
    )
    return join_hot_keys(members, people, "component").select(
        F.col("cookie").alias("user_pseudo_id"), "person_key", "cookies", "accounts"
    )
