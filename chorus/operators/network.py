"""Who talks to whom: influence in the reply network, and communities that share users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from chorus.functions.text import author_key
from chorus.session import run_folder

# A user's communities are paired in blocks of about so many, each pair of blocks by itself.
COMMUNITIES_A_BLOCK = 100


def replies(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """(replier, author, n): distinct comments of one user that answer another's comment or submission."""
    posts = lambda rows, kind: rows.select(F.concat(F.lit(kind), "id").alias("name"), author_key().alias("author"))
    posted = posts(comments, "t1_").unionByName(posts(submissions, "t3_")).where("author IS NOT NULL AND name IS NOT NULL").distinct()
    return (comments.select(author_key().alias("replier"), F.col("parent_id").alias("name"), "id").join(posted.hint("merge"), "name")
            .where("replier <> author").groupBy("replier", "author").agg(F.countDistinct("id").alias("n")))


def user_influence(comments: DataFrame, submissions: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                   max_steps: int = 250) -> DataFrame:
    """(author_key, repliers, replies, influence) of every user.

    Influence is weighted PageRank: each user passes `damping` of theirs to the
    users they answer, by the number of replies, or to all alike if they answer
    nobody, and the rest is spread evenly.  Steps repeat until all changes add up to less than `tolerance`.  Each
    step is a written table, so a lost executor repeats one step at most.  All
    joins are sort-merge joins: a broadcast would pass the users through the driver in every step.
    """
    spark = comments.sparkSession
    run = run_folder(spark, "user_influence")
    edges = replies(comments, submissions)
    edges.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("replier"))).write.parquet(f"{run}/replies")
    # Kept in place and in order by replier: no step moves or sorts the replies again.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = spark.read.parquet(f"{run}/replies").repartition(parts, "replier").sortWithinPartitions("replier").persist()
    users = comments.select(author_key().alias("author_key")).unionByName(submissions.select(author_key().alias("author_key")))
    users = users.where("author_key IS NOT NULL").distinct()
    n_users = users.count()
    answering = edges.select(F.col("replier").alias("author_key"), F.lit(True).alias("answers")).distinct()
    ranks = users.join(answering.hint("merge"), "author_key", "left").withColumn("influence", F.lit(1.0 / max(n_users, 1)))
    try:
        for step in range(max_steps + 1):
            state = Observation()
            kept = F.sum(F.when(F.col("answers").isNull(), F.col("influence")))
            change = F.sum(F.abs(F.col("influence") - F.col("before"))) if step else F.lit(None).cast("double")
            ranks.observe(state, F.coalesce(kept, F.lit(0.0)).alias("silent"), F.coalesce(change, F.lit(float("inf") if not step else 0.0)).alias("change")) \
                .write.parquet(f"{run}/step-{step}")
            ranks = spark.read.parquet(f"{run}/step-{step}")
            silent = state.get["silent"]
            if state.get["change"] < tolerance or not n_users:
                break
            passed = (edges.join(ranks.select(F.col("author_key").alias("replier"), "influence").hint("merge"), "replier")
                      .groupBy(F.col("author").alias("author_key")).agg(F.sum(F.col("influence") * F.col("share")).alias("passed")))
            everyone = (1 - damping + damping * silent) / n_users
            ranks = (ranks.select("author_key", "answers", F.col("influence").alias("before")).join(passed.hint("merge"), "author_key", "left")
                     .withColumn("influence", everyone + damping * F.coalesce("passed", F.lit(0.0))).drop("passed"))
        else:
            raise RuntimeError(f"influence did not settle within {max_steps} steps")
    finally:
        edges.unpersist()
    answered = spark.read.parquet(f"{run}/replies").groupBy(F.col("author").alias("author_key")).agg(
        F.count(F.lit(1)).alias("repliers"), F.sum("n").alias("replies"))
    return ranks.join(answered.hint("merge"), "author_key", "left").select(
        "author_key", F.coalesce("repliers", F.lit(0)).cast("long").alias("repliers"), F.coalesce("replies", F.lit(0)).cast("long").alias("replies"), "influence")


def community_overlap(comments: DataFrame) -> DataFrame:
    """(subreddit_a, subreddit_b, users_a, users_b, shared, jaccard) of every two communities with a common user.

    A user of very many communities has nearly as many pairs as the square of
    their number.  Those communities are dealt into blocks, and each two blocks are
    paired by themselves, so such users are spread over many tasks.
    """
    members = comments.where("author IS NOT NULL").select(author_key().alias("user"), "subreddit").distinct()
    blocks = members.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / COMMUNITIES_A_BLOCK).alias("blocks"))
    dealt = members.join(blocks, "user").withColumn("block", F.pmod(F.xxhash64("subreddit"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("user", F.col("block").alias("i"), others.alias("j"), F.col("subreddit").alias("subreddit_a"))
    right = dealt.select("user", others.alias("i"), F.col("block").alias("j"), F.col("subreddit").alias("subreddit_b"))
    shared = (left.join(right, ["user", "i", "j"]).where("subreddit_a < subreddit_b")
              .groupBy("subreddit_a", "subreddit_b").agg(F.count(F.lit(1)).alias("shared")))
    users = members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("users"))
    sized = lambda side: users.select(F.col("subreddit").alias(f"subreddit_{side}"), F.col("users").alias(f"users_{side}"))
    return (shared.join(sized("a"), "subreddit_a").join(sized("b"), "subreddit_b")
            .select("subreddit_a", "subreddit_b", "users_a", "users_b", "shared",
                    (F.col("shared") / (F.col("users_a") + F.col("users_b") - F.col("shared"))).alias("jaccard")))
