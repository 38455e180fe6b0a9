"""Text operators: tokens, term counts, chunking, prompts, completions and chat turns.

Nearly all are Spark expressions over whole texts (regular expressions,
array functions and higher-order functions), so they run inside the JVM on
every partition; keyword search scores passages in NumPy.  Tokens are runs of two or more Unicode letters, digits or
underscores after Unicode lower-casing, the same rule in every operator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalar import TOKEN_RE, col_of, strip
from tessera.operators.rank import numbered

CONTEXT_SEPARATOR = "\n\n---\n\n"
#: Questions and passages that a keyword search scores at a time.
QUESTIONS, PASSAGES = 256, 1024

# The answer-from-context prompt; {context} and {question} are filled per row.
ANSWER_TEMPLATE = ("You are an AI assistant.\nAnswer the question using ONLY the context below."
                   "\n\nContext:\n{context}\n\nQuestion:\n{question}\n\nAnswer:")


def tokens(text: str | Column) -> Column:
    """Lower-cased word tokens of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(TOKEN_RE), 0)


def bag_of_words(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per (key, term) with the term's count in the text."""
    return (df.select(key, F.explode(tokens(text)).alias("term"))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def chunk_lines(text: str | Column, max_chars: int = 800) -> Column:
    """Greedy packing of stripped non-empty lines into chunks of at most ``max_chars``.

    A line joins the open chunk (after a newline) while the result fits;
    otherwise the chunk closes and the line opens the next one.  A line
    longer than the limit is a chunk of its own.  Runs as one ``aggregate``
    over the line array, entirely in the JVM.
    """
    lines = F.filter(F.transform(F.split(col_of(text), "\n"), lambda s: strip(s)),
                     lambda s: F.length(s) > 0)
    empty = F.array().cast(T.ArrayType(T.StringType()))
    init = F.struct(empty.alias("done"), F.lit(None).cast("string").alias("cur"))

    def step(acc, line):
        cur = acc["cur"]
        fits = F.length(cur) + F.length(line) + 1 <= max_chars
        return (F.when(cur.isNull(), F.struct(acc["done"].alias("done"), line.alias("cur")))
                .when(fits, F.struct(acc["done"].alias("done"),
                                     F.concat(cur, F.lit("\n"), line).alias("cur")))
                .otherwise(F.struct(F.concat(acc["done"], F.array(cur)).alias("done"),
                                    line.alias("cur"))))

    def finish(acc):
        return F.when(acc["cur"].isNull(), acc["done"]).otherwise(
            F.concat(acc["done"], F.array(acc["cur"])))

    return F.aggregate(lines, init, step, finish)


def chunk_text(df: DataFrame, key: str, text: str, max_chars: int = 800) -> DataFrame:
    """One row per (key, chunk_no) with the chunk text."""
    return (df.select(key, F.posexplode(chunk_lines(text, max_chars)).alias("chunk_no", "text"))
            .withColumn("chunk_no", F.col("chunk_no").cast("int")))


def asked_counts(passages: DataFrame, passage_key: list[str], words: str, asked: list[str]) -> DataFrame:
    """(``passage_key``, size, terms, times): how often each passage holds the ``asked`` words, by their numbers."""
    known = pa.array(asked, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(passage_key))
            size = pc.fill_null(pc.list_value_length(lists), 0).cast(pa.int32())
            number = pc.fill_null(pc.index_in(lists.flatten(), value_set=known), -1).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(lists)), size.to_numpy(zero_copy_only=False))
            held, times = np.unique((row * len(asked) + number)[number >= 0], return_counts=True)
            ends = np.searchsorted(held, np.arange(len(lists) + 1) * len(asked)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(passage_key)], size,
                 *(pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (held % max(len(asked), 1), times))],
                names=[*passage_key, "size", "terms", "times"])

    kinds = T.StructType([passages.schema[c] for c in passage_key] + [
        T.StructField("size", T.IntegerType()), *(T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("terms", "times"))])
    return passages.select(*passage_key, words).mapInArrow(count, kinds)


def keyword_search(questions: DataFrame, passages: DataFrame, question_key: str, passage_key: list[str],
                   text: str = "text", words: str = "words", k: int = 3,
                   keep: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> DataFrame:
    """The ``k`` passages that match each question best by its words (BM25), ties by passage key.

    A word counts more the fewer passages hold it, and less with every repeat
    and in long passages.  Passages come with the array of their ``words``; the
    questions are few enough for every task to know them all.  A task scores
    its passages against all questions and only passes on the best of each, so
    pairs of questions and passages are never shuffled.  The counts of asked
    words are read three times; ``keep`` may save them.
    """
    asked = (questions.select(question_key, F.array_distinct(tokens(text)).alias("terms")).filter(F.size("terms") > 0)
             .groupBy(question_key).agg(F.flatten(F.collect_list("terms")).alias("terms")).collect())
    keys, terms = [r[0] for r in asked], sorted({t for r in asked for t in r.terms})
    number = {t: i for i, t in enumerate(terms)}
    wanted = [np.array([number[t] for t in r.terms]) for r in asked]
    # Rows with the same key and size are one passage, though each counts towards the number and mean size.
    counts = keep(asked_counts(passages, passage_key, words, terms).groupBy(*passage_key, "size").agg(
        F.count(F.lit(1)).alias("copies"), *(F.flatten(F.collect_list(c)).alias(c) for c in ("terms", "times"))))
    many, total = counts.agg(F.sum("copies"), F.sum(F.col("size") * F.col("copies"))).first()
    many, mean = many or 0, (total or 0) / (many or 1)
    holders = np.zeros(len(terms))
    for term, n in counts.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count().collect():
        holders[term] = n
    rarity = np.log(1 + (many - holders + 0.5) / (holders + 0.5))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values(passage_key, ignore_index=True)
            held = batch["terms"].str.len().to_numpy(np.int64)
            if not held.sum():
                continue
            row, first = np.repeat(np.arange(len(batch)), held), np.cumsum(held) - held
            term, times = (np.concatenate(batch[c].to_list()) for c in ("terms", "times"))
            damping = 1.2 * (0.25 + 0.75 * batch["size"].to_numpy()[:, None] / mean)
            for low in range(0, len(wanted), QUESTIONS):
                some = wanted[low:low + QUESTIONS]
                used, column = np.unique(np.concatenate(some), return_inverse=True)
                weights = np.zeros((len(used), len(some)))
                np.add.at(weights, (column, np.repeat(np.arange(len(some)), [len(w) for w in some])), rarity[used][column])
                place = np.full(len(terms), -1)
                place[used] = np.arange(len(used))
                scores = np.empty((len(batch), len(some)))
                for at in range(0, len(batch), PASSAGES):
                    part = slice(first[at], first[at + PASSAGES] if at + PASSAGES < len(batch) else len(term))
                    known = place[term[part]] >= 0
                    matrix = np.zeros((len(scores[at:at + PASSAGES]), len(used)))
                    np.add.at(matrix, (row[part][known] - at, place[term[part]][known]), times[part][known])
                    scores[at:at + PASSAGES] = (matrix * 2.2 / (matrix + damping[at:at + PASSAGES])) @ weights
                scores = scores.round(6)
                least = np.partition(scores, -k, axis=0)[-k] if k < len(scores) else np.zeros(len(some))
                question, passage = np.nonzero(((scores >= least) & (scores > 0)).T)
                found = pd.DataFrame({"question": question, "passage": passage, "score": scores[passage, question]})
                found = (found.sort_values(["question", "score", "passage"], ascending=[True, False, True])
                         .groupby("question").head(k))
                out = batch.loc[found["passage"], passage_key].reset_index(drop=True)
                out.insert(0, question_key, pd.Series([keys[low + q] for q in found["question"]], dtype=object))
                yield out.assign(score=found["score"].to_numpy())

    kinds = T.StructType([questions.schema[question_key], *(passages.schema[c] for c in passage_key),
                          T.StructField("score", T.DoubleType())])
    order = Window.partitionBy(question_key).orderBy(F.desc("score"), *passage_key)
    return (counts.mapInPandas(best, kinds).withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k).select(question_key, "rank", *passage_key, "score"))


def join_pages(df: DataFrame, key: str, page: str, text: str, sep: str = "\n\n") -> DataFrame:
    """(``key``, pages, ``text``): the pages of each document in order, joined by a blank line.

    A page without text counts as an empty one.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(page).alias("p"), F.coalesce(text, F.lit("")).alias("t"))))
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("pages"),
                               F.array_join(F.transform(ordered, lambda s: s["t"]), sep).alias(text))


def build_context(hits: DataFrame, key: str, rank: str, text: str, k: int = 2,
                  limit: int = 2000, sep: str = CONTEXT_SEPARATOR) -> DataFrame:
    """The first ``k`` hits in rank order joined by ``sep``; only the last ``limit`` characters kept."""
    top = hits.filter(F.col(rank) <= k)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(text).alias("t"))))
    joined = F.array_join(F.transform(ordered, lambda s: s["t"]), sep)
    return top.groupBy(key).agg(F.right(joined, F.lit(limit)).alias("context"))


def render(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders of a template with column values, verbatim.

    The template is split on its placeholders once, on the driver; values are
    concatenated as they are, so braces inside values are never interpreted.
    """
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        end = rest.find("}", start) if start >= 0 else -1
        if start < 0 or end < 0 or rest[start + 1:end] not in values:
            if start < 0 or end < 0:
                parts.append(F.lit(rest))
                break
            parts.append(F.lit(rest[:end + 1]))
            rest = rest[end + 1:]
            continue
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(F.coalesce(values[rest[start + 1:end]].cast("string"), F.lit("")))
        rest = rest[end + 1:]
    return F.concat(*parts) if parts else F.lit("")


def clean_completion(text: str | Column, stop: str = "<END>") -> Column:
    """Text before the first stop marker, stripped; text without a marker is unchanged."""
    t = col_of(text)
    return F.when(F.instr(t, stop) > 0, strip(F.substring_index(t, stop, 1))).otherwise(t)


def after_last_colon(text: str | Column, stop: str = "Example:") -> Column:
    """Text after the last ':' cut at the next ``stop`` word, stripped."""
    t = F.substring_index(col_of(text), ":", -1)
    return strip(F.substring_index(t, stop, 1))


def _sort_key(*cols: str) -> list[Column]:
    """Struct fields that sort ascending with nulls last, column by column."""
    out = []
    for i, c in enumerate(cols):
        out += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return out


def to_messages(turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One nested chat record per conversation, messages ordered by turn (missing turns last)."""
    ordered = F.array_sort(F.collect_list(F.struct(*_sort_key(turn, role, text),
                                                   F.col(role).alias("r"), F.col(text).alias("c"))))
    msgs = F.transform(ordered, lambda s: F.struct(s["r"].alias("role"), s["c"].alias("content")))
    return turns.groupBy(key).agg(msgs.alias("messages"))


def to_turns(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Nested chat records back to one row per turn (0-based position)."""
    return (chats.select(key, F.posexplode("messages").alias("turn", "m"))
            .select(key, F.col("turn").cast("long"), F.col("m.role").alias("role"),
                    F.col("m.content").alias("text")))


def cut_transcripts(turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                    role: str = "role", text: str = "text", stop: str = "exit",
                    stop_role: str = "user", max_turns: int = 10) -> DataFrame:
    """Turns through the first ``stop_role`` turn mentioning ``stop``, else the first ``max_turns``.

    The stop turn of each conversation is an aggregate (combined map-side),
    and the first turns of the others are a per-group limit that Spark applies
    before its shuffle, so a very long conversation never sorts on one task.
    """
    is_stop = (F.col(role) == stop_role) & F.col(text).contains(stop)
    stops = (turns.filter(is_stop).groupBy(key).agg(F.min(turn).alias("_stop"))
             .filter(F.col("_stop").isNotNull()))
    with_stop = (turns.join(stops, key)
                 .filter(F.col(turn) <= F.col("_stop")).drop("_stop"))
    first = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in (turn, role, text)])
    without = (turns.join(stops.select(key), key, "left_anti")
               .withColumn("_pos", F.row_number().over(first))
               .filter(F.col("_pos") <= max_turns).drop("_pos"))
    return with_stop.unionByName(without)


def encode_tokens(df: DataFrame, key: str, text: str, vocab: DataFrame, max_len: int = 32,
                  pad_id: int = 0, unknown_id: int = 1) -> DataFrame:
    """Token ids from a supplied vocabulary (token, id), truncated and padded, with a mask.

    Only the first ``max_len`` tokens of each text are looked up, so the join
    with the vocabulary moves at most ``max_len`` rows per document.
    """
    first = df.select(key, F.slice(tokens(text), 1, max_len).alias("_toks"))
    looked = (first.select(key, F.posexplode("_toks").alias("_pos", "token"))
              .join(vocab.select("token", F.col("id").cast("int").alias("_id")), "token", "left")
              .groupBy(key)
              .agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_id", F.lit(unknown_id))
                                                        .alias("_id")))).alias("_ids")))
    ids = F.coalesce(F.transform("_ids", lambda s: s["_id"]), F.array().cast("array<int>"))
    n = F.size(ids)
    pad = F.array_repeat(F.lit(pad_id), F.lit(max_len) - n)
    return (first.select(key).join(looked, key, "left")
            .select(key, F.concat(ids, pad).alias("ids"),
                    F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.lit(max_len) - n))
                    .alias("mask"),
                    n.cast("int").alias("length")))


def vocabulary(df: DataFrame, text: str, first_id: int = 2) -> DataFrame:
    """Distinct tokens of ``text`` in code-point order, numbered from ``first_id``."""
    distinct = df.select(F.explode(tokens(text)).alias("token")).distinct()
    return numbered(distinct, [F.col("token")], "id").withColumn("id", F.col("id") + (first_id - 1))


def group_entities(tagged: DataFrame, key: str, pos: str, word: str, tag: str,
                   score: str) -> DataFrame:
    """Merge adjacent ``B-X`` / ``I-X`` tags of a token tagger into entity spans.

    A span starts at a ``B-`` tag, at an ``I-`` tag whose group differs from
    the previous token's, or after an ``O`` tag; its word is the tokens joined
    by spaces and its score the mean token score.
    """
    w = Window.partitionBy(key).orderBy(pos)
    group = F.when(F.col(tag).rlike("^[BI]-"), F.substring(F.col(tag), 3, 1 << 20))
    prev_group = F.lag(group).over(w)
    prev_pos = F.lag(pos).over(w)
    starts = (F.col(tag).startswith("B-") | prev_group.isNull() | (prev_group != group)
              | (prev_pos != F.col(pos) - 1))
    tagged = (tagged.withColumn("_group", group)
              .withColumn("_start", F.when(F.col("_group").isNotNull(), starts.cast("int")))
              .filter(F.col("_group").isNotNull()))
    span = F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    words = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(word).alias("w"))))
    return (tagged.withColumn("_span", span)
            .groupBy(key, "_span")
            .agg(F.array_join(F.transform(words, lambda s: s["w"]), " ").alias("word"),
                 F.first("_group").alias("entity_group"), F.avg(score).alias("score"),
                 F.min(pos).alias("start"))
            .drop("_span"))
