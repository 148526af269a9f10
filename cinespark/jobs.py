"""Runnable jobs: each reads the stored tables below a folder and returns its
result as a DataFrame.

Every job takes ``(spark, base)``, where ``base`` is the folder holding the
tables as ``<name>.parquet``. Jobs that store a result write it to a fresh
folder below the session's ``spark.checkpoint.dir`` (or to ``out`` when
given) and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.operators import browse as B
from cinespark.operators import cards as C
from cinespark.operators import catalog as K
from cinespark.operators import insights as I
from cinespark.operators import messages as M
from cinespark.operators import recommend as R
from cinespark.operators import requests as Q
from cinespark.operators import responses as P
from cinespark.operators import history, refetch, search, serving, suggest, visitors
from cinespark.plans.storage import run_folder, write_table
from cinespark.sources import tables as T


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or run_folder(spark, name)


def busiest_title(spark: SparkSession, base: str) -> str:
    """The most requested title that resolves to a movie (ties by title);
    the lowest-id movie's title when no request resolves. Used as the
    default title of the single-title jobs."""
    requests = T.read_requests(spark, base)
    catalog = T.read_catalog(spark, base)
    index = K.title_index(catalog).select("title")
    row = (
        Q.title_requests(requests)
        .join(index, "title", "left_semi")
        .orderBy(F.col("requests").desc(), F.col("title").asc())
        .select("title")
        .first()
    )
    if row is not None:
        return row["title"]
    row = index.join(K.title_index(catalog), "title").orderBy("seed_id").first()
    return row["title"] if row is not None else ""


# ------------------------------------------------------------ browsing


def browse_page(spark, base, page: int = 1, page_size: int = 10) -> DataFrame:
    return B.browse_page(T.read_catalog(spark, base), page, page_size)


def page_count(spark, base, page: int = 1, page_size: int = 10) -> DataFrame:
    return B.page_count(T.read_catalog(spark, base), page, page_size)


def browse_ranking(spark, base, out: str | None = None) -> DataFrame:
    ranking = B.browse_ranking(T.read_catalog(spark, base))
    return write_table(ranking, _out(spark, "browse_ranking", out))


def serve_browse_requests(spark, base) -> DataFrame:
    return B.serve_browse_requests(T.read_requests(spark, base), T.read_catalog(spark, base))


def request_outcomes(spark, base) -> DataFrame:
    return B.request_outcomes(T.read_requests(spark, base), T.read_catalog(spark, base))


# ------------------------------------------------------------ cards


def movie_cards(spark, base, out: str | None = None) -> DataFrame:
    cards = C.movie_cards(T.read_catalog(spark, base))
    return write_table(cards, _out(spark, "movie_cards", out))


def movie_descriptions(spark, base) -> DataFrame:
    return C.movie_descriptions(T.read_catalog(spark, base))


def export_catalog_documents(spark, base, out: str | None = None) -> DataFrame:
    """Write one JSON document per line to ``out`` and return ``doc_id, doc``."""
    path = _out(spark, "export_catalog_documents", out)
    docs = C.catalog_documents(T.read_catalog(spark, base))
    docs.select("doc").write.mode("overwrite").text(path)
    written = spark.read.text(path).select(F.col("value").alias("doc"))
    return written.select(
        F.get_json_object("doc", "$.id").cast("long").alias("doc_id"), "doc"
    )


# ------------------------------------------------------------ charts and rollups


def release_distribution(spark, base, grain: str = "year") -> DataFrame:
    return I.release_distribution(T.read_catalog(spark, base), grain)


def top_popular(spark, base) -> DataFrame:
    return I.top_popular(T.read_catalog(spark, base))


def top_voted(spark, base) -> DataFrame:
    return I.top_voted(T.read_catalog(spark, base))


def genre_ratings(spark, base) -> DataFrame:
    return I.genre_ratings(T.read_catalog(spark, base))


def genre_trends(spark, base) -> DataFrame:
    return I.genre_trends(T.read_catalog(spark, base))


def language_distribution(spark, base) -> DataFrame:
    return I.language_distribution(T.read_catalog(spark, base))


def genre_cooccurrence(spark, base) -> DataFrame:
    return I.genre_cooccurrence(T.read_catalog(spark, base))


def company_rollup(spark, base) -> DataFrame:
    return I.company_rollup(T.read_catalog(spark, base))


def country_rollup(spark, base) -> DataFrame:
    return I.country_rollup(T.read_catalog(spark, base))


def collection_rollup(spark, base) -> DataFrame:
    return I.collection_rollup(T.read_catalog(spark, base))


def yearly_finance(spark, base) -> DataFrame:
    return I.yearly_finance(T.read_catalog(spark, base))


def approx_popularity_quantiles(spark, base) -> DataFrame:
    return I.approx_popularity_quantiles(T.read_catalog(spark, base))


# ------------------------------------------------------------ catalogue upkeep


def catalog_quality_report(spark, base, out: str | None = None) -> DataFrame:
    report = K.catalog_quality_report(T.read_catalog(spark, base))
    return write_table(report, _out(spark, "catalog_quality_report", out))


def dedupe_catalog(spark, base, out: str | None = None) -> DataFrame:
    compact = K.dedupe_catalog(T.read_catalog(spark, base))
    return write_table(compact, _out(spark, "dedupe_catalog", out))


def upsert_catalog(spark, base, out: str | None = None) -> DataFrame:
    merged = K.upsert_catalog(T.read_catalog(spark, base), T.read_messages(spark, base))
    return write_table(merged, _out(spark, "upsert_catalog", out))


def catalog_changes(spark, base) -> DataFrame:
    return K.catalog_changes(T.read_catalog(spark, base), T.read_messages(spark, base))


def catalog_history(spark, base, out: str | None = None) -> DataFrame:
    """Store every version of each movie with the time it was valid."""
    return write_table(history.catalog_history(T.read_messages(spark, base)), _out(spark, "catalog_history", out))


def title_index(spark, base, out: str | None = None) -> DataFrame:
    index = K.title_index(T.read_catalog(spark, base))
    return write_table(index, _out(spark, "title_index", out))


def duplicate_titles(spark, base) -> DataFrame:
    return K.duplicate_titles(T.read_catalog(spark, base))


def unknown_genres(spark, base) -> DataFrame:
    return K.unknown_genres(T.read_catalog(spark, base), T.read_genres(spark, base))


# ------------------------------------------------------------ messages


def ingest_movie_batch(spark, base, out: str | None = None) -> DataFrame:
    rows = M.ingest_batch(T.read_messages(spark, base))
    return write_table(rows, _out(spark, "ingest_movie_batch", out))


def typed_movies(spark, base, out: str | None = None) -> DataFrame:
    typed = M.typed_movies(T.read_messages(spark, base))
    return write_table(typed, _out(spark, "typed_movies", out))


def quarantine_bad_messages(spark, base, out: str | None = None) -> DataFrame:
    """Write failing messages with their reason to ``<out>/quarantine`` and
    the good ones to ``<out>/good``; return the quarantine report."""
    path = _out(spark, "quarantine_bad_messages", out)
    good, bad = M.split_messages(T.read_messages(spark, base))
    write_table(good, f"{path}/good")
    stored = write_table(bad, f"{path}/quarantine")
    return stored.select(*M.MESSAGE_NAME, "reason").dropDuplicates(M.MESSAGE_NAME)


def dedupe_messages(spark, base, out: str | None = None) -> DataFrame:
    unique = M.dedupe_messages(T.read_messages(spark, base))
    return write_table(unique, _out(spark, "dedupe_messages", out))


def late_message_report(spark, base) -> DataFrame:
    return M.late_message_report(T.read_messages(spark, base))


# ------------------------------------------------------------ poller


def split_responses(spark, base, out: str | None = None) -> DataFrame:
    """Write ok and failed attempts to ``<out>/ok`` and ``<out>/failed`` and
    return both together."""
    path = _out(spark, "split_responses", out)
    ok, failed = P.split_responses(T.read_responses(spark, base))
    return write_table(ok, f"{path}/ok").unionByName(write_table(failed, f"{path}/failed"))


def publish_movie_messages(spark, base, out: str | None = None) -> DataFrame:
    """Append a message per ok attempt to the topic folder ``<out>/topic``
    and report failed attempts in ``<out>/failed``."""
    from cinespark.sources.sinks import publish_messages

    path = _out(spark, "publish_movie_messages", out)
    responses = T.read_responses(spark, base)
    messages = P.movie_messages_from(responses)
    _, failed = P.split_responses(responses)
    publish_messages(messages, path=f"{path}/topic")
    write_table(failed, f"{path}/failed")
    return spark.read.parquet(f"{path}/topic").select("attempt_id", "key", "value")


def retry_backlog(spark, base) -> DataFrame:
    return P.retry_backlog(T.read_responses(spark, base))


def poller_resume_point(spark, base) -> DataFrame:
    return P.poller_resume_point(T.read_responses(spark, base))


def unpublished_movies(spark, base) -> DataFrame:
    return P.unpublished_movies(T.read_responses(spark, base), T.read_messages(spark, base))


def fetch_outcomes_daily(spark, base) -> DataFrame:
    return P.fetch_outcomes_daily(T.read_responses(spark, base))


def refetch_queue(spark, base, out: str | None = None) -> DataFrame:
    """Store the order in which the poller should fetch stored movies again."""
    queue = refetch.refetch_queue(T.read_catalog(spark, base), T.read_responses(spark, base), T.read_requests(spark, base))
    return write_table(queue, _out(spark, "refetch_queue", out))


def publish_lag(spark, base) -> DataFrame:
    return P.publish_lag(T.read_responses(spark, base), T.read_messages(spark, base))


# ------------------------------------------------------------ web log


def resolve_titles(spark, base) -> DataFrame:
    return Q.resolve_titles(T.read_requests(spark, base), T.read_catalog(spark, base))


def recommend_requests(spark, base) -> DataFrame:
    return Q.recommend_requests(T.read_requests(spark, base), T.read_catalog(spark, base))


def unresolved_titles(spark, base) -> DataFrame:
    return Q.unresolved_titles(T.read_requests(spark, base), T.read_catalog(spark, base))


def top_requested_titles(spark, base) -> DataFrame:
    return Q.top_requested_titles(T.read_requests(spark, base))


def approx_top_requested_titles(spark, base) -> DataFrame:
    return Q.approx_top_requested_titles(T.read_requests(spark, base))


def approx_distinct_clients(spark, base) -> DataFrame:
    return Q.approx_distinct_clients(T.read_requests(spark, base))


def suggest_titles(spark, base) -> DataFrame:
    return suggest.suggest_titles(T.read_requests(spark, base), T.read_catalog(spark, base))


def search_movies(spark, base, out: str | None = None) -> DataFrame:
    """Index the words of all movies, and answer the titles that found no movie with the best text matches."""
    root, catalog = _out(spark, "search_movies", out), T.read_catalog(spark, base)
    search.release_index(catalog, root)
    return search.search(spark, root, Q.unresolved_titles(T.read_requests(spark, base), catalog))


def also_requested(spark, base) -> DataFrame:
    return visitors.also_requested(T.read_requests(spark, base), T.read_catalog(spark, base))


def visits(spark, base) -> DataFrame:
    return visitors.visits(T.read_requests(spark, base), T.read_catalog(spark, base))


def recommendation_hits(spark, base) -> DataFrame:
    return visitors.recommendation_hits(T.read_requests(spark, base), T.read_catalog(spark, base))


# ------------------------------------------------------------ recommendations


def movie_details(spark, base, title: str | None = None) -> DataFrame:
    title = busiest_title(spark, base) if title is None else title
    return R.movie_details(T.read_catalog(spark, base), title)


def recommend_for_title(spark, base, title: str | None = None) -> DataFrame:
    title = busiest_title(spark, base) if title is None else title
    return R.recommend_for_title(T.read_catalog(spark, base), title)


def recommend_with_collection(spark, base, title: str | None = None) -> DataFrame:
    title = busiest_title(spark, base) if title is None else title
    return R.recommend_for_title(
        T.read_catalog(spark, base), title, R.Rules(use_collection=True)
    )


def recommend_distinct_titles(spark, base, title: str | None = None) -> DataFrame:
    title = busiest_title(spark, base) if title is None else title
    return R.recommend_distinct_titles(T.read_catalog(spark, base), title)


def recommend_all_movies(spark, base, out: str | None = None) -> DataFrame:
    """Store every movie's list as a serving table keyed by ``seed_id``.

    Each file is sorted by seed and rank, so Parquet's row-group statistics
    let a lookup of one seed skip the row groups that cannot hold it."""
    lists = R.recommend_all(T.read_catalog(spark, base))
    return write_table(
        lists.sortWithinPartitions("seed_id", "rank"), _out(spark, "recommend_all_movies", out)
    )


def recommendation_cards(spark, base, out: str | None = None) -> DataFrame:
    """Store every movie's list as the page shows it, keyed by ``seed_id``."""
    cards = C.recommendation_cards(recommend_all_movies(spark, base), T.read_catalog(spark, base))
    return write_table(
        cards.repartition("seed_id").sortWithinPartitions("seed_id", "rank"),
        _out(spark, "recommendation_cards", out),
    )


def stale_recommendations(spark, base) -> DataFrame:
    """Stored lists that name movies which newer messages have changed, or that are gone."""
    keyed = upsert_catalog(spark, base)
    return history.stale_recommendations(recommend_all_movies(spark, base), catalog_changes(spark, base), keyed)


def candidate_counts(spark, base) -> DataFrame:
    return R.candidate_counts(T.read_catalog(spark, base))


def most_recommended(spark, base) -> DataFrame:
    return R.most_recommended(recommend_all_movies(spark, base))


def release_serving_tables(spark, base, out: str | None = None) -> DataFrame:
    """Put the merged catalogue and its serving tables into service together; return their sizes."""
    root = _out(spark, "release_serving_tables", out)
    serving.release_serving_tables(T.read_catalog(spark, base), T.read_messages(spark, base), root)
    return serving.released_rows(spark, root)


# ------------------------------------------------------------ streams
#
# Each streaming job reads its table as a stream, runs until everything
# available has been processed (as a scheduled run would), and returns its
# sink read back. A run folder holds the sinks and the checkpoints.


def _finish(spark, queries) -> None:
    from cinespark.streaming.runner import await_all

    await_all(spark, queries if isinstance(queries, list) else [queries])


def ingest_movie_stream(spark, base, out: str | None = None) -> DataFrame:
    from cinespark.sources.streams import read_message_stream
    from cinespark.streaming.ingest import ingest_movie_stream as ingest

    path = _out(spark, "ingest_movie_stream", out)
    stream = read_message_stream(spark, base, "movie_messages.parquet")
    _finish(spark, ingest(stream, f"{path}/catalog", f"{path}/checkpoint", once=True))
    return spark.read.schema(_catalog_schema()).parquet(f"{path}/catalog")


def _catalog_schema():
    from cinespark import schema as S

    return S.CATALOG


def fan_out_ingest(spark, base, out: str | None = None) -> DataFrame:
    from cinespark.sources.streams import read_message_stream
    from cinespark.streaming.ingest import fan_out_ingest as fan_out

    path = _out(spark, "fan_out_ingest", out)
    stream = read_message_stream(spark, base, "movie_messages.parquet", files_per_batch=1)
    fan_out(spark, stream, f"{path}/catalog", f"{path}/checkpoint", once=True)
    return spark.read.schema(_catalog_schema()).parquet(f"{path}/catalog")


def poll_to_topic_stream(spark, base, out: str | None = None) -> DataFrame:
    """Publish the poller's logged responses as they would arrive; return the topic."""
    from cinespark import schema as S
    from cinespark.sources.streams import read_file_stream
    from cinespark.streaming import publish

    path = _out(spark, "poll_to_topic_stream", out)
    stream = read_file_stream(spark, base, S.RESPONSES, "fetch_responses.parquet")
    _finish(spark, publish.publish_responses(stream, f"{path}/published", f"{path}/checkpoint", once=True))
    return publish.read_published(spark, f"{path}/published").select("attempt_id", "movie_id", "key", "value")


def search_index_stream(spark, base, out: str | None = None) -> DataFrame:
    """Feed the topic to a search index, kept as Parquet files, and the console."""
    from cinespark.sources.streams import read_message_stream
    from cinespark.streaming.ingest import search_index_stream as feed_index

    path = _out(spark, "search_index_stream", out)
    stream = read_message_stream(spark, base, "movie_messages.parquet", files_per_batch=1)
    feed_index(spark, stream, f"{path}/index", f"{path}/checkpoint", once=True)
    return spark.read.schema("id bigint, doc string").parquet(f"{path}/index")


def messages_per_hour_stream(spark, base, out: str | None = None) -> DataFrame:
    from cinespark.sources.streams import read_message_stream
    from cinespark.streaming import counts

    path = _out(spark, "messages_per_hour_stream", out)
    stream = read_message_stream(spark, base, "movie_messages.parquet")
    _finish(spark, counts.messages_per_hour_stream(stream, f"{path}/out", f"{path}/ck", once=True))
    return counts.read_messages_per_hour(spark, f"{path}/out")


def request_counts_stream(spark, base, out: str | None = None) -> DataFrame:
    from cinespark.sources.streams import read_request_stream
    from cinespark.streaming import counts

    path = _out(spark, "request_counts_stream", out)
    stream = read_request_stream(spark, base, "web_requests.parquet")
    _finish(spark, counts.request_counts_stream(stream, f"{path}/out", f"{path}/ck", once=True))
    return spark.read.parquet(f"{path}/out")


def dedupe_message_stream(spark, base, out: str | None = None) -> DataFrame:
    from cinespark.sources.streams import read_message_stream
    from cinespark.streaming.dedupe import OUTPUT
    from cinespark.streaming.dedupe import dedupe_message_stream as dedupe

    path = _out(spark, "dedupe_message_stream", out)
    stream = read_message_stream(spark, base, "movie_messages.parquet")
    _finish(spark, dedupe(stream, f"{path}/out", f"{path}/ck", once=True))
    return spark.read.parquet(f"{path}/out").select(*OUTPUT)


def upsert_catalog_stream(spark, base, out: str | None = None) -> DataFrame:
    from cinespark.sources.streams import read_message_stream
    from cinespark.streaming import upsert

    path = _out(spark, "upsert_catalog_stream", out)
    upsert.create_keyed_catalog(T.read_catalog(spark, base), f"{path}/table")
    stream = read_message_stream(spark, base, "movie_messages.parquet")
    _finish(spark, upsert.upsert_catalog_stream(spark, stream, f"{path}/table", f"{path}/ck", once=True))
    return upsert.read_keyed_catalog(spark, f"{path}/table")


def recommend_stream(spark, base, out: str | None = None) -> DataFrame:
    from cinespark.sources.streams import read_request_stream
    from cinespark.streaming import recommend as RS

    path = _out(spark, "recommend_stream", out)
    stream = read_request_stream(spark, base, "web_requests.parquet")
    query = RS.recommend_stream(
        spark, stream, lambda: T.read_catalog(spark, base), f"{path}/out", f"{path}/ck", once=True
    )
    _finish(spark, query)
    return RS.read_answers(spark, f"{path}/out")


def live_dashboard(spark, base, out: str | None = None) -> DataFrame:
    from cinespark.sources.streams import read_message_stream
    from cinespark.streaming import dashboard

    path = _out(spark, "live_dashboard", out)
    stream = read_message_stream(spark, base, "movie_messages.parquet")
    _finish(spark, dashboard.live_dashboard(spark, stream, f"{path}/out", f"{path}/ck", once=True))
    return dashboard.dashboard_summary(dashboard.read_dashboard(spark, f"{path}/out"))


# ------------------------------------------------------------ recommendation graph


def recommendation_components(spark, base) -> DataFrame:
    from cinespark.operators.graph import connected_components, link_edges, movie_nodes

    catalog = T.read_catalog(spark, base)
    lists = recommend_all_movies(spark, base)
    return connected_components(movie_nodes(catalog), link_edges(lists))


def recommendation_rank(spark, base) -> DataFrame:
    from cinespark.operators.graph import link_edges, link_rank, movie_nodes

    catalog = T.read_catalog(spark, base)
    lists = recommend_all_movies(spark, base)
    return link_rank(movie_nodes(catalog), link_edges(lists))


def approx_recommend_all(spark, base) -> DataFrame:
    return R.approx_recommend_all(T.read_catalog(spark, base))


def refresh_recommendations(spark, base, out: str | None = None) -> DataFrame:
    """Store lists for the stored catalogue, merge the messages, and bring
    the stored lists up to date; return the refreshed lists."""
    from cinespark.operators.refresh import read_lists, refresh_lists, write_lists

    path = _out(spark, "refresh_recommendations", out)
    catalog = T.read_catalog(spark, base)
    write_lists(R.recommend_all(catalog), f"{path}/lists")
    merged = K.upsert_catalog(catalog, T.read_messages(spark, base))
    merged = write_table(merged, f"{path}/catalog")
    refresh_lists(spark, R.recommend_all(merged), f"{path}/lists", f"{path}/changes")
    return read_lists(spark, f"{path}/lists")


# ------------------------------------------------------------ models


def rating_model(spark, base, out: str | None = None) -> DataFrame:
    """Train, save the model to ``<out>/model``, store the held-out error
    beside the baseline's in ``<out>/report``, and return the predictions."""
    from cinespark.operators.learn import train_rating_model

    path = _out(spark, "rating_model", out)
    model, predictions, report = train_rating_model(T.read_catalog(spark, base))
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame(
        [(report.model_rmse, report.baseline_rmse, report.held_out_movies)],
        "model_rmse double, baseline_rmse double, held_out_movies bigint",
    ).write.mode("overwrite").parquet(f"{path}/report")
    return write_table(predictions, f"{path}/predictions")


def genre_tagger(spark, base, out: str | None = None) -> DataFrame:
    """Train, save the model to ``<out>/model``, store the held-out F1 beside
    the baseline's in ``<out>/report``, and return the tags."""
    from cinespark.operators.learn import save_genre_model, train_genre_tagger

    path = _out(spark, "genre_tagger", out)
    model, tags, report = train_genre_tagger(T.read_catalog(spark, base))
    save_genre_model(model, f"{path}/model")
    spark.createDataFrame([report]).write.mode("overwrite").parquet(f"{path}/report")
    return write_table(tags, f"{path}/tags")


def lookup_recommendations(spark, base) -> DataFrame:
    """Store the title index and all-movie lists, then answer every logged
    recommendation request by lookup in them."""
    index = title_index(spark, base)
    lists = recommend_all_movies(spark, base)
    return Q.lookup_recommendations(T.read_requests(spark, base), index, lists)
