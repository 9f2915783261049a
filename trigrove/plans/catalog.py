"""Ready-made jobs over a folder of tables.

Each function takes a session and a folder holding the tables as
``<name>.parquet`` (``ngram_lines``, ``count_lines``, ``score_lines``,
``completion_requests``, ``documents``) and returns the job's result as a
DataFrame. Corpus jobs skip malformed lines (drop mode) so that a dirty
delivery still yields its valid records; the strict mode of the underlying
operators is the default for callers who want a build to fail instead.

Jobs that write files (sinks, builds) write under a fresh folder in the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigrove.functions.text import join_words
from trigrove.operators import (
    backoff, backoff_model, counts, evaluation, fit, lookup, misspellings, phrases, ranking, reports, rerank, scores, serving,
    sinks, sketches, stats, usage,
)
from trigrove.plans import build, cli, completions, revisions, text_model
from trigrove.session import materialize, prepare_session, scratch_path
from trigrove.sources import corpus, saved_files
from trigrove.sources.documents import document_records
from trigrove.sources.requests import distinct_requests, parse_requests
from trigrove.sources.requests import parsed_requests as parse_request_log
from trigrove.sources.text_files import folder_lines_in_order

DROP = corpus.DROP


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "ngram_lines")


def corpus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.scan_records(corpus_lines(spark, data_dir), DROP)


def corpus_tables(spark: SparkSession, data_dir: str) -> completions.CountTables:
    return completions.count_records(corpus_records(spark, data_dir))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return completions.score_tables(corpus_tables(spark, data_dir))


# --- reading and cleaning the corpus ----------------------------------------

def ngram_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_records(spark, data_dir)


def ngram_key_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.trimmed_keys(corpus_lines(spark, data_dir))


def trigram_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.split_keys(corpus.trimmed_keys(corpus_lines(spark, data_dir)))


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantined lines to their own table and returns them."""
    path = scratch_path(spark, "quarantine")
    corpus.quarantine(corpus_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def unigram_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.unigram_explode(corpus_records(spark, data_dir))


def bigram_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.bigram_explode(corpus_records(spark, data_dir))


# --- counting, joining, scoring ----------------------------------------------

def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_tables(spark, data_dir).trigrams


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_tables(spark, data_dir).unigrams


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_tables(spark, data_dir).bigrams


def token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_tables(spark, data_dir).total


def bigram_trigram_index(spark: SparkSession, data_dir: str) -> DataFrame:
    t = corpus_tables(spark, data_dir)
    return counts.pair_index(t.trigrams, t.bigrams)


def trigram_bigram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = corpus_tables(spark, data_dir)
    return stats.trigram_bigram_join(t.trigrams, t.bigrams)


def trigram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_tables(spark, data_dir).stats()


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.interpolation_weights(corpus_tables(spark, data_dir).stats())


def interpolated_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.interpolated_score(corpus_tables(spark, data_dir).stats())


def truncated_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.truncated_score(corpus_tables(spark, data_dir).stats())


def word_position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.word_position_profile(corpus_records(spark, data_dir))


# --- ranking -----------------------------------------------------------------

def corpus_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: ranked next words of every context, written in ``w1, w2, rank`` order."""
    return materialize(completions.complete_corpus(corpus_lines(spark, data_dir), DROP), "completions")


def corpus_completions_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = completions.complete_corpus(corpus_lines(spark, data_dir), DROP, scores.TRUNCATED)
    return materialize(ranked, "completions")


def ranked_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(ranking.ranked_completions(corpus_scores(spark, data_dir)), "completions")


def context_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.context_projection(corpus_scores(spark, data_dir))


def top_k_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_k_completions(corpus_scores(spark, data_dir), 3)


def completions_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most counted next word of every context in each decade, to see which suggestions rest on old usage."""
    return ranking.top_word_by_decade(corpus.dated_records(corpus_lines(spark, data_dir)))


def scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How high each scorer ranks every tenth line when it learns from the others."""
    tables, held_out = completions.split_records(corpus_records(spark, data_dir))
    return evaluation.compare_scorers(evaluation.all_scores(tables.of_contexts(held_out).stats()), held_out)


def context_candidate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.context_candidate_profile(corpus_scores(spark, data_dir))


def completions_serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one row per context, sorted by key so a reader can seek a context, and reads it back."""
    path = scratch_path(spark, "serving")
    rows = ranking.serving_rows(corpus_scores(spark, data_dir), 10)
    rows.orderBy("w1", "w2").write.parquet(path)
    return spark.read.parquet(path)


def greedy_phrase_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.greedy_phrases(materialize(corpus_scores(spark, data_dir), "scores"))


def phrase_continuations_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.phrase_continuations(materialize(corpus_scores(spark, data_dir), "scores"))


# --- documents -----------------------------------------------------------------

def document_trigram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_records(_table(spark, data_dir, "documents"))


def document_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(completions.complete_documents(_table(spark, data_dir, "documents")), "completions")


# --- saved files -----------------------------------------------------------------

def count_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_files.count_table(_table(spark, data_dir, "count_lines"))


def score_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_files.parse_score_lines(_table(spark, data_dir, "score_lines"))


def rank_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = saved_files.parse_score_lines(_table(spark, data_dir, "score_lines"))
    ranked = ranking.ranked_completions(saved, tie_breakers=("line_id",))
    return materialize(ranked.select("line_id", "w1", "w2", "w3", "score", "rank"), "completions")


def score_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(build.score_count_lines(_table(spark, data_dir, "count_lines")), "completions")


def count_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "count-files")
    sinks.write_count_table(corpus_tables(spark, data_dir).trigrams, path)
    return folder_lines_in_order(spark, path)


def score_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "score-files")
    ranked = completions.complete_corpus(corpus_lines(spark, data_dir), DROP)
    sinks.write_score_table(ranked, path, presorted=True)
    return folder_lines_in_order(spark, path)


def pair_index_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "pair-index-files")
    sinks.write_pair_index(bigram_trigram_index(spark, data_dir), path)
    return folder_lines_in_order(spark, path)


# --- builds ------------------------------------------------------------------------

def build_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = build.build_counts(corpus_lines(spark, data_dir), scratch_path(spark, "model"), DROP)
    return tables.stacked()


def build_counts_with_pair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = scratch_path(spark, "model")
    build.build_counts(corpus_lines(spark, data_dir), model_dir, DROP, with_pair_index=True)
    from trigrove.plans import model

    return model.read_table(spark, model_dir, model.PAIR_INDEX)


def score_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = scratch_path(spark, "model")
    build.build_counts(corpus_lines(spark, data_dir), model_dir, DROP)
    return materialize(build.score_saved_counts(spark, model_dir), "completions")


def restartable_build_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = build.restartable_build_counts(corpus_lines(spark, data_dir), scratch_path(spark, "model"), DROP)
    return tables.stacked()


def merge_corpus_into_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "saved-counts")
    build.init_saved_counts(_table(spark, data_dir, "count_lines"), root)
    return build.merge_corpus(corpus_lines(spark, data_dir), root, DROP)


def shard_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every shard, then re-delivers one; the table is unchanged by the repeat."""
    path = scratch_path(spark, "shard-counts")
    lines = corpus_lines(spark, data_dir)
    build.upsert_shard_counts(lines, path, DROP)
    first = lines.agg(F.min("shard")).first()[0]
    if first is not None:
        build.upsert_shard_counts(lines.where(F.col("shard") == first), path, DROP)
    return build.read_shard_counts(spark, path)


def _revised_corpus(spark: SparkSession, data_dir: str) -> str:
    """A store with the counts of the corpus, revised by the later deliveries; returns its folder."""
    root = scratch_path(spark, "revisions")
    revisions.start(corpus_lines(spark, data_dir), root)
    revisions.revise(_table(spark, data_dir, "ngram_revisions"), root, scratch_path(spark, "rejected-deliveries"))
    return root


def revised_corpus_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count tables once sound later deliveries have replaced their shards; bad ones are only reported."""
    return revisions.read(spark, _revised_corpus(spark, data_dir)).stacked()


def serving_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the completion service must insert, update and delete after the corpus was revised."""
    root = _revised_corpus(spark, data_dir)
    versions = revisions.read(spark, root, 0), revisions.read(spark, root)
    return serving.changes(*(ranking.best_words(completions.score_tables(tables), 10) for tables in versions))


def completion_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return cli.run(
        spark, corpus_lines(spark, data_dir), scratch_path(spark, "model"), scratch_path(spark, "out"),
        do_build=True, on_malformed=DROP,
    )


def text_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run through text files, from counting to ranking."""
    ranked = text_model.run(spark, scratch_path(spark, "text-run"), corpus_lines(spark, data_dir), DROP)
    return materialize(ranked, "completions")


# --- reports -----------------------------------------------------------------------

def shard_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shard_quality(corpus_lines(spark, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeated_lines(corpus_lines(spark, data_dir))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = materialize(reports.lines_by_trigram(corpus_lines(spark, data_dir)), "counted-lines")
    t = completions.count_tables(counted.where("w1 is not null").drop("lines"))
    return reports.corpus_summary(counted, t.trigrams, t.unigrams, t.bigrams, t.total)


def context_fanout_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.context_fanout_distribution(corpus_tables(spark, data_dir).trigrams)


def count_of_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_of_counts(corpus_tables(spark, data_dir).trigrams)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_words(corpus_tables(spark, data_dir).unigrams, 100)


def saved_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.saved_counts_audit(saved_files.count_table(_table(spark, data_dir, "count_lines")))


def saved_vs_corpus_trigram_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = saved_files.saved_trigrams(saved_files.count_table(_table(spark, data_dir, "count_lines")))
    return reports.trigram_count_diff(saved, corpus_tables(spark, data_dir).trigrams)


def score_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = saved_files.parse_score_lines(_table(spark, data_dir, "score_lines"))
    return reports.score_drift(saved, corpus_scores(spark, data_dir))


def top1_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = saved_files.parse_score_lines(_table(spark, data_dir, "score_lines"))
    saved_best = ranking.best_per_context(saved, tie_breakers=("line_id",))
    new_best = ranking.best_per_context(corpus_scores(spark, data_dir))
    return reports.top1_change(saved_best, new_best)


# --- requests --------------------------------------------------------------------------

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "completion_requests")


def _requested_scores(requests: DataFrame, tables: completions.CountTables) -> DataFrame:
    """Scored candidates of the contexts that requests ask for."""
    asked = parse_requests(requests).where(F.col("cw1").isNotNull())
    return completions.score_tables(tables.of_contexts(asked.select(F.col("cw1").alias("w1"), F.col("cw2").alias("w2"))))


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_request_log(_requests(spark, data_dir))


def request_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.request_latency_profile(_requests(spark, data_dir))


def request_context_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.request_context_popularity(_requests(spark, data_dir))


def completion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    return lookup.completion_lookup(requests, _requested_scores(requests, corpus_tables(spark, data_dir)))


def completions_with_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to k suggestions for every request, from its context, its last word or common words."""
    requests, tables = _requests(spark, data_dir), corpus_tables(spark, data_dir)
    return backoff.completions_with_backoff(requests, _requested_scores(requests, tables), tables.bigrams, tables.unigrams)


def context_coverage_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests have a candidate that begins as typed, for each length of the typed part."""
    return evaluation.coverage_by_prefix(_requests(spark, data_dir), corpus_tables(spark, data_dir).trigrams)


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    return lookup.unanswered_requests(requests, _requested_scores(requests, corpus_tables(spark, data_dir)))


def completion_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    return lookup.completion_hit_rate(requests, _requested_scores(requests, corpus_tables(spark, data_dir)))


def hit_rate_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    return lookup.hit_rate_by_context(requests, _requested_scores(requests, corpus_tables(spark, data_dir)))


# --- learning from and about use ------------------------------------------------------------

def usage_trained_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked completions learnt from the corpus and from the words that users typed."""
    trigrams = counts.trigram_counts(corpus_records(spark, data_dir))
    both = materialize(usage.counts_with_usage(trigrams, usage.typed_trigrams(_requests(spark, data_dir))), "trigrams")
    scored = completions.score_tables(completions.count_tables(both.select(*usage.WORDS, "n")))
    ranked = ranking.ranked_completions(scored.join(both.drop("n"), usage.WORDS))
    return materialize(ranked.select(*usage.WORDS, "corpus_n", "typed_n", "score", "rank"), "completions")


def keystroke_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many letters of each chosen word the suggestions spare; the share over all is written as a report."""
    requests = _requests(spark, data_dir)
    savings = materialize(usage.keystroke_savings(requests, _requested_scores(requests, corpus_tables(spark, data_dir))), "savings")
    usage.saved_share(savings).write.parquet(scratch_path(spark, "saved-share"))
    return savings


def likely_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate words that a more common candidate probably corrects."""
    return misspellings.likely_misspellings(corpus_tables(spark, data_dir).trigrams)


def backoff_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as a normalised back-off model, also written as ARPA text."""
    t = corpus_tables(spark, data_dir)
    model = materialize(backoff_model.backoff_model(t.trigrams, t.bigrams, t.unigrams), "backoff-model")
    backoff_model.write_arpa(model, scratch_path(spark, "arpa"))
    return model


# --- approximate summaries and fitting ----------------------------------------------------

def approx_distinct_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_trigrams(corpus_records(spark, data_dir))


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    records = corpus_records(spark, data_dir)
    total = counts.token_total(records)
    return sketches.approx_heavy_words(records, total)


def approx_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_bigram_counts(corpus_records(spark, data_dir))


def approx_context_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_context_score_quantiles(corpus_scores(spark, data_dir))


def fit_interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit.fit_interpolation_weights(corpus_records(spark, data_dir))


def completion_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions for every request, reordered by a blend learned from other sessions' choices.

    Returns ``(request_id, suggestion, score, position)`` like the lookup,
    with ``score`` the blended likelihood.
    """
    requests, t = _requests(spark, data_dir), corpus_tables(spark, data_dir)
    return rerank.completion_reranker(requests, _requested_scores(requests, t), t.unigrams, t.total)
