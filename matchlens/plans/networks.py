"""Graph analyses of shared teams and devices: cheater rings, linked accounts and suspicion propagation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    zeroifnull,
)

from matchlens.functions.columns import present
from matchlens.functions.rules import is_anomaly
from matchlens.operators.bucketed import BucketedJoinSide
from matchlens.operators.graph import connected_components, count_partners
from matchlens.operators.joins import look_up
from matchlens.plans.verdicts import get_confirmed_cheaters, session_verdicts
from matchlens.sources.dataset import read_events, read_profile_changes, read_reviews
from matchlens.sources.folders import IterationCheckpoint, materialise

_TEAM_KEYS = ["match_id", "team_id"]

# Checkpoint interval: each checkpoint costs a Spark job, but longer query plans are increasingly slow to optimise.
_STEPS_PER_PLAN = 2


def _distinct_members(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct player ids, aliased as ``member``, in each group defined by ``keys``."""
    return (
        df.filter(present("player_id", *keys))
        .select(col("player_id").alias("member"), *keys)
        .distinct()
    )


def _with_component(
    members: DataFrame, components: DataFrame, output_col: str
) -> DataFrame:
    labelled = members.join(components, "member", "left").withColumn(
        output_col, coalesce("component", "member")
    )
    return labelled.drop("component").withColumnRenamed("member", "player_id")


def find_rings(events: DataFrame) -> DataFrame:
    """Group suspects (players with at least 10% anomalous events) into connected components by shared teams."""
    suspects = (
        events.groupBy(col("player_id").alias("member"))
        .agg((count_if(is_anomaly()) * 10 >= count("*")).alias("is_suspect"))
        .filter("is_suspect")
    )
    teams = materialise(
        look_up(_distinct_members(events, *_TEAM_KEYS), suspects, ["member"], "semi")
    )
    ring_members = _with_component(
        count_partners(teams, _TEAM_KEYS),
        connected_components(teams, _TEAM_KEYS),
        "ring_id",
    )
    ring_sizes = ring_members.groupBy("ring_id").agg(
        count("partners").alias("ring_size")
    )
    return look_up(ring_members, ring_sizes, ["ring_id"]).select(
        "player_id", "ring_id", "ring_size", "partners"
    )


def link_accounts(changes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Group players into connected components by devices they ever shared, and count confirmed cheaters in each."""
    devices = _distinct_members(
        changes.filter("NOT is_deleted AND device_id != ''"), "device_id"
    )
    accounts = _with_component(
        _distinct_members(changes),
        connected_components(devices, ["device_id"]),
        "group_id",
    )
    group_stats = (
        accounts.join(get_confirmed_cheaters(reviews), "player_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            count("convicted_at").alias("convicted_accounts"),
        )
    )
    return look_up(accounts, group_stats, ["group_id"])


def propagate_suspicion(
    events: DataFrame, reviews: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Propagate suspicion scores from labelled players to their teammates, weighted by matches played together.

    A player's seed is the fraction of their labelled sessions confirmed as cheating. Each step updates a score to
    (1 - damping) * seed + damping * the teammates' weighted mean score.
    """
    teams = materialise(_distinct_members(events, *_TEAM_KEYS))
    seeds = (
        session_verdicts(reviews)
        .groupBy(col("player_id").alias("member"))
        .agg(avg(col("is_cheater").cast("int")).alias("seed"))
    )
    member_to_pool, pool_to_member = map(
        BucketedJoinSide.store, _pools(teams, seeds), ("member", "pool")
    )

    score_sum = F.sum("score").alias("total")
    new_score = (
        (1 - damping) * F.sum("seed")
        + damping * F.sum(col("share") * zeroifnull("total"))
    ).alias("score")
    checkpoint = IterationCheckpoint(events.sparkSession)
    scores = seeds.withColumnRenamed("seed", "score")
    for step in range(1, steps + 1):
        pool_totals = member_to_pool.join(scores).groupBy("pool").agg(score_sum)
        scores = (
            pool_to_member.join(pool_totals, "left").groupBy("member").agg(new_score)
        )
        if step % _STEPS_PER_PLAN == 0:
            scores = checkpoint.advance(scores)

    players = _distinct_members(events)
    for member_stats in (count_partners(teams, _TEAM_KEYS), seeds, scores):
        players = players.join(member_stats, "member", "left")
    # Clamp to [0, 1]: subtracting a player's own score from a pool total can introduce floating-point error.
    suspicion = least(greatest(coalesce("score", "seed"), lit(0.0)), lit(1.0))
    return players.select(
        "member", zeroifnull("partners"), zeroifnull("seed"), suspicion
    ).toDF("player_id", "teammates", "seed", "suspicion")


def _pools(teams: DataFrame, seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return member-to-pool and pool-to-member edges that give the teammates' weighted mean without a pairwise join.

    A pool sums the scores of players who were on the same set of teams in a match. A player has one
    incoming edge from each pool in the match that shares a team with them, even if it shares several.
    A per-player pool with a negative edge weight subtracts their own score and supplies their seed.
    """
    rosters = materialise(
        teams.groupBy("member", "match_id")
        .agg(sort_array(collect_list("team_id")).alias("sides"))
        .withColumn("pool", concat_ws(":", col("sides").cast("string"), "match_id"))
    )
    by_team = rosters.withColumn("team_id", explode("sides"))
    pools = by_team.groupBy(
        *_TEAM_KEYS, col("sides").alias("their_sides"), col("pool").alias("their_pool")
    ).count()
    adjacent_pools = (
        look_up(by_team, pools, _TEAM_KEYS)
        .filter(col("team_id") == array_min(array_intersect("sides", "their_sides")))
        .withColumns(
            {"is_own": col("pool") == col("their_pool"), "pool": col("their_pool")}
        )
    )
    weights = materialise(
        adjacent_pools.groupBy("member")
        .agg(
            count_if("is_own").alias("matches"),
            (F.sum("count") - count_if("is_own")).alias("weight"),
        )
        .filter("weight > 0")
        .join(seeds, "member", "left")
    )
    team_edges = look_up(adjacent_pools, weights, ["member"]).select(
        "member", "pool", (1 / col("weight")).alias("share"), lit(0.0).alias("seed")
    )
    self_edges = weights.select(
        "member",
        concat(lit(":"), "member").alias("pool"),
        (-col("matches") / col("weight")).alias("share"),
        zeroifnull("seed").alias("seed"),
    )
    member_to_pool = rosters.select("member", "pool").unionByName(
        self_edges.select("member", "pool")
    )
    return member_to_pool, materialise(team_edges.unionByName(self_edges))


def cheater_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rings of suspected cheaters connected directly or transitively by shared teams."""
    return find_rings(read_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared devices to identify confirmed cheaters who return on another account."""
    return link_accounts(
        read_profile_changes(spark, data_dir), read_reviews(spark, data_dir)
    )


def suspicion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suspicion score per player that increases the more they team up with confirmed cheaters."""
    return propagate_suspicion(
        read_events(spark, data_dir), read_reviews(spark, data_dir)
    )
