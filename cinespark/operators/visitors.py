"""What visitors' requests say about movies, the recommendations and the site.

The jobs follow clients through the request log. One client, such as a crawler,
may have made a large share of all requests, so no task ever holds a client's
whole history.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.operators.browse import REQUEST_OUTCOMES_SQL, request_outcomes
from cinespark.operators.recommend import Rules, recommend_in_rounds, title_seed_rows
from cinespark.operators.requests import resolve_titles
from cinespark.plans.ranking import global_rank, running_max_before
from cinespark.plans.storage import cut_lineage

#: Clients whose movies are never paired with each other: those with the most
#: movies, if they have more than a few. Their number bounds the groups below.
HEAVY_CLIENTS = 8
HEAVY_MOVIES = 100

#: Movies looked up, once per client, in one block; a task compares two blocks.
#: There are a few blocks at least, so that several tasks share the work.
BLOCK = 250_000
FEWEST_BLOCKS = 4

#: Pairs of movies that a task counts at a time, unless one movie has more.
PAIRS_AT_ONCE = 4_000_000


def followed_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """``request_id, client_id, requested_at, title, seed_id`` of requests that found a movie."""
    asked = requests.where("client_id is not null").dropDuplicates(["request_id"])
    resolved = resolve_titles(requests, catalog).where("status = 'ok'").select("request_id", "title", "seed_id")
    return asked.select("request_id", "client_id", "requested_at").join(resolved, "request_id")


def most_shared_in_block(k: int, pairs_at_once: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function from a block of movies and one of others, each with its clients,
    to each movie's ``k`` others with most clients in common."""

    def best(movies: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({name: np.empty(0, "int64") for name in ("seed_id", "id", "clients")})]
        movies, others = movies.sort_values("seed_id"), others.sort_values("client_id")
        clients, wanted = others["client_id"].to_numpy(), movies["client_id"].to_numpy()
        first = np.searchsorted(clients, wanted)
        sizes = np.searchsorted(clients, wanted, "right") - first
        ids, at, code = np.unique(others["id"].to_numpy(), return_index=True, return_inverse=True)
        other_notes = others["other_note"].to_numpy()[at]
        seeds, starts = np.unique(movies["seed_id"].to_numpy(), return_index=True)
        notes = movies["note"].to_numpy()[starts]
        ends = np.append(starts[1:], len(movies))
        pairs = np.append(0, np.cumsum(sizes))
        low = 0
        while low < len(seeds):
            high = max(low + 1, np.searchsorted(pairs[ends], pairs[starts[low]] + pairs_at_once, "right"))
            rows = slice(starts[low], ends[high - 1])
            n = sizes[rows]
            seed = np.repeat(np.repeat(np.arange(high - low), ends[low:high] - starts[low:high]), n)
            place = np.arange(n.sum()) + np.repeat(first[rows] - (np.cumsum(n) - n), n)
            pair, own = np.unique(seed * len(ids) + code[place], return_counts=True)
            seed, other = low + pair // max(1, len(ids)), pair % max(1, len(ids))
            total = own + np.bitwise_count(notes[seed] & other_notes[other])
            different = seeds[seed] != ids[other]
            seed, other, total = seed[different], other[different], total[different]
            # Pairs are in order of seed and id, which a stable sort keeps among equals.
            order = np.lexsort((-total, seed))
            seed, other, total = seed[order], other[order], total[order]
            top = np.arange(len(seed)) - np.searchsorted(seed, seed) < k
            found.append(pd.DataFrame({"seed_id": seeds[seed[top]], "id": ids[other[top]], "clients": total[top]}))
            low = high
        return pd.concat(found)

    return best


def also_requested(
    requests: DataFrame,
    catalog: DataFrame,
    k: int = 10,
    heavy_clients: int = HEAVY_CLIENTS,
    heavy_movies: int = HEAVY_MOVIES,
) -> DataFrame:
    """``seed_id, rank, id, clients``: the ``k`` other movies that most clients of a movie looked up.

    Ties go to the smaller id. Movies of ordinary clients are paired and
    counted in tasks that compare two blocks of movies and pass on only the
    best, so that the pairs themselves are never stored or shuffled. A client with very many movies would add a pair for every two of
    them; instead each movie notes which heavy clients asked for it. Movies
    with the same note are alike to them, so the best ``k + 1`` partners per
    note stand for all pairs that only heavy clients make: any other movie is
    behind ``k`` of these. The result is that of counting every pair.
    """
    looked_up = cut_lineage(followed_requests(requests, catalog).select("client_id", "seed_id").distinct())
    sizes = looked_up.groupBy("client_id").count().where(F.col("count") > heavy_movies)
    heavy = [row["client_id"] for row in sizes.orderBy(F.desc("count"), "client_id").limit(heavy_clients).collect()]
    is_heavy = F.col("client_id").isin(heavy) if heavy else F.lit(False)
    bits = [F.when(F.col("client_id") == client, F.lit(1 << i)) for i, client in enumerate(heavy)]
    note = F.coalesce(F.bit_or(F.coalesce(*bits, F.lit(0))), F.lit(0)).cast("long")
    notes = cut_lineage(looked_up.groupBy("seed_id").agg(note.alias("note")))

    light = cut_lineage(looked_up.where(~is_heavy).join(notes, "seed_id"))
    blocks = max(FEWEST_BLOCKS, -(-light.count() // BLOCK))
    own, every = F.pmod(F.xxhash64("seed_id"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    movies = light.select("client_id", "seed_id", "note", own.cast("int").alias("a"), every.alias("b"))
    others = light.select(
        "client_id", F.col("seed_id").alias("id"), F.col("note").alias("other_note"), every.alias("a"), own.cast("int").alias("b")
    )
    paired = movies.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInPandas(
        most_shared_in_block(k, PAIRS_AT_ONCE), "seed_id long, id long, clients long"
    )
    shared = F.bit_count(F.col("note").bitwiseAND(F.col("other_note"))).cast("long")

    # At most 2 ** heavy_clients notes, each with k + 1 movies.
    lowest = Window.partitionBy("other_note").orderBy("id")
    first = notes.where("note != 0").select(F.col("note").alias("other_note"), F.col("seed_id").alias("id"))
    first = cut_lineage(first.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= k + 1).drop("place"))
    best = Window.partitionBy("note").orderBy(F.desc("clients"), "id")
    alike = (
        first.select(F.col("other_note").alias("note")).distinct()
        .join(F.broadcast(first), F.col("note").bitwiseAND(F.col("other_note")) != 0)
        .select("note", "id", shared.alias("clients"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k + 1)
        .select("note", "id", "clients")
    )
    alike = notes.join(F.broadcast(alike), "note").where("seed_id != id").select("seed_id", "id", "clients")

    counted = paired.unionByName(alike).groupBy("seed_id", "id").agg(F.max("clients").alias("clients"))
    by_clients = Window.partitionBy("seed_id").orderBy(F.desc("clients"), "id")
    ranked = counted.withColumn("rank", F.row_number().over(by_clients)).where(F.col("rank") <= k)
    return ranked.select("seed_id", F.col("rank").cast("long").alias("rank"), "id", "clients")


def next_requests(followed: DataFrame) -> DataFrame:
    """``title, seed_id, next_id, trials``: how often a client went from one movie straight to another.

    Requests are numbered by client and time over all tasks, and each meets
    the one of the next number, so a client's requests may lie in many tasks.
    """
    order = [F.col("client_id").asc(), F.col("requested_at").asc(), F.col("request_id").asc()]
    numbered = cut_lineage(global_rank(followed, order, "number"))
    after = numbered.select(
        (F.col("number") - 1).alias("number"), F.col("client_id").alias("next_client"), F.col("seed_id").alias("next_id")
    )
    return (
        numbered.join(after, "number")
        .where("client_id = next_client and seed_id != next_id")
        .groupBy("title", "seed_id", "next_id")
        .agg(F.count(F.lit(1)).alias("trials"))
    )


def recommendation_hits(requests: DataFrame, catalog: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``seed_id, trials, hits, hit_rate``: how often a client's next movie was in the list just shown.

    A trial is a request whose client then asks for another movie; it is a hit
    if that movie was listed. Each title is answered once, however often it
    was asked.
    """
    steps = cut_lineage(next_requests(followed_requests(requests, catalog)))
    seeds = title_seed_rows(catalog).join(steps.select("title").distinct(), "title", "left_semi")
    lists = recommend_in_rounds(catalog, seeds, rules, key="title")
    listed = lists.select(F.col("seed_key").alias("title"), F.col("id").alias("next_id"), F.lit(True).alias("hit")).distinct()
    hits = F.coalesce(F.sum(F.when(F.col("hit"), F.col("trials"))), F.lit(0))
    return (
        steps.join(listed.hint("merge"), ["title", "next_id"], "left")
        .groupBy("seed_id")
        .agg(F.sum("trials").alias("trials"), hits.alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("trials"))
    )


def visits(requests: DataFrame, catalog: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: ``client_id, started_at, ended_at, requests, pages, lists, not_found, seconds_to_list``.

    A visit ends when its client asks for nothing for longer than
    ``pause_minutes``. ``pages`` and ``lists`` count the pages of the catalogue
    and the recommendations that it was shown, ``not_found`` the titles that it
    asked for in vain. ``seconds_to_list`` is the time to its first list, null
    if it never got one.

    Requests are numbered by client and time over all tasks. The request before
    and the start of the visit are then running maxima over blocks of numbers,
    so that a client's requests may lie in many tasks.
    """
    asked = requests.where("client_id is not null").dropDuplicates(["request_id"])
    outcomes = request_outcomes(requests, catalog)
    answered = asked.select("request_id", "client_id", "requested_at").join(outcomes, "request_id")
    order = [F.col("client_id").asc(), F.col("requested_at").asc(), F.col("request_id").asc()]
    numbered = global_rank(answered, order, "number").withColumn("at", F.unix_micros("requested_at"))
    followed = running_max_before(numbered, ["client_id"], "number", "at", "before")
    pause = F.col("at") - F.col("before")
    begins = F.col("before").isNull() | (pause > pause_minutes * 60_000_000)
    marked = cut_lineage(followed.withColumn("begin", F.when(begins, F.col("number"))))
    visit = F.coalesce("begin", "earlier").alias("visit")
    shown, listed = F.col("outcome") == "ok", F.col("route") == "/recommendations"
    to_list = F.min(F.when(shown & listed, F.col("at"))) - F.min("at")
    return (
        running_max_before(marked, ["client_id"], "number", "begin", "earlier")
        .select("*", visit)
        .groupBy("client_id", "visit")
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(shown & ~listed).alias("pages"),
            F.count_if(shown & listed).alias("lists"),
            F.count_if(F.col("outcome") == "not_found").alias("not_found"),
            (to_list / 1_000_000).alias("seconds_to_list"),
        )
        .drop("visit")
    )


# ---------------------------------------------------------------- the same results in SQL

VISITS_SQL = f"""
with outcomes as ({REQUEST_OUTCOMES_SQL}),
asked as (select distinct on (request_id) request_id, client_id, requested_at from web_requests
  where client_id is not null),
paused as (select *, coalesce(requested_at - lag(requested_at) over steps > interval 30 minute, true) as begins
  from asked join outcomes using (request_id)
  window steps as (partition by client_id order by requested_at, request_id)),
numbered as (select *, count(*) filter (begins) over (partition by client_id
  order by requested_at, request_id rows unbounded preceding) as visit from paused)
select client_id, min(requested_at) as started_at, max(requested_at) as ended_at, count(*)::bigint as requests,
  count(*) filter (outcome = 'ok' and route = '/')::bigint as pages,
  count(*) filter (outcome = 'ok' and route = '/recommendations')::bigint as lists,
  count(*) filter (outcome = 'not_found')::bigint as not_found,
  (epoch_us(min(requested_at) filter (outcome = 'ok' and route = '/recommendations'))
    - epoch_us(min(requested_at))) / 1e6 as seconds_to_list
from numbered group by client_id, visit
"""
