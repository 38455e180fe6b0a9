"""Batch inference with caller-supplied models, embeddings and retrieval-augmented answers.

A model is given as a *loader*: a zero-argument function that builds it.
Each Python worker calls the loader once and keeps the model for every
batch it is given afterwards (workers are reused across tasks), and rows
reach the model in Arrow batches through ``mapInPandas``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import text as text_ops
from tessera.operators import vectors

_MODELS: dict[str, object] = {}


@lru_cache(maxsize=256)
def model_token(loader: Callable[[], object]) -> str:
    """The name under which workers remember the model of ``loader``.

    It is made on the driver: a loader defined in a script arrives in every
    task as a new function, so the function itself cannot serve as a key.
    """
    return uuid.uuid4().hex


def loaded(token: str, loader: Callable[[], object]) -> object:
    """The model of a loader in this worker, built on first use."""
    if token not in _MODELS:
        _MODELS[token] = loader()
    return _MODELS[token]


def map_batches(df: DataFrame, loader: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                schema: str) -> DataFrame:
    """Apply a loaded model to every Arrow batch of ``df``.

    The model is a function from a pandas batch to a pandas batch with the
    columns of ``schema`` (keys included).
    """
    token = model_token(loader)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = loaded(token, loader)
        for b in batches:
            if not b.empty:
                yield model(b)

    return df.mapInPandas(run, schema)


def hashed_embedding(df: DataFrame, text: str, out: str = "embedding", dim: int = 256) -> DataFrame:
    """The offline default encoder: L2-normalised hashed term counts, computed in the JVM."""
    tokens = df.withColumn("_tokens", text_ops.tokens(text))
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim).transform(tokens)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    return (unit.withColumn(out, vector_to_array("_unit", "float32"))
            .drop("_tokens", "_tf", "_unit"))


def embed(df: DataFrame, text: str, encoder: Callable[[], Callable] | None = None,
          out: str = "embedding", dim: int = 256) -> DataFrame:
    """One vector per row: the caller's encoder (texts -> vectors) or the hashed default."""
    if encoder is None:
        return hashed_embedding(df, text, out, dim)
    cols, token = df.columns, model_token(encoder)

    def encode(b: pd.DataFrame) -> pd.DataFrame:
        vecs = loaded(token, encoder)(b[text].fillna("").tolist())
        return b.assign(**{out: [list(map(float, v)) for v in vecs]})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return map_batches(df.select(*cols), lambda: encode, f"{schema}, `{out}` array<float>")


def answer_questions(questions: DataFrame, chunks: DataFrame, generator: Callable[[], Callable],
                     encoder: Callable[[], Callable] | None = None, k: int = 2,
                     limit: int = 2000, template: str = text_ops.ANSWER_TEMPLATE) -> DataFrame:
    """Retrieve, build the context, render the prompt and generate, per question.

    ``questions`` has ``item_id, text``; ``chunks`` has ``doc_id, chunk_no,
    text``.  Returns ``item_id, answer, sources`` (the chunk ids used) and the
    prompt.
    """
    q = embed(questions, "text", encoder).select(F.col("item_id"), F.col("embedding"))
    # Chunk vectors are computed once and checkpointed, which also fixes the row ids.
    c = (embed(chunks, "text", encoder)
         .withColumn("chunk_key", F.monotonically_increasing_id())
         .select("chunk_key", "doc_id", "chunk_no", "text", "embedding").checkpoint(eager=True))
    hits = vectors.retrieve(q, c, "item_id", "embedding", "chunk_key", "embedding", k)
    ranked = (hits.join(c.select("chunk_key", "doc_id", "chunk_no", "text"),
                        hits["vec_id"] == c["chunk_key"])
              .select(F.col("query_id").alias("item_id"), "rank", "doc_id", "chunk_no", "text"))
    context = text_ops.build_context(ranked, "item_id", "rank", "text", k, limit)
    sources = ranked.groupBy("item_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", "doc_id", "chunk_no"))).alias("sources"))
    prompts = (questions.select("item_id", F.col("text").alias("question"))
               .join(context, "item_id", "left")
               .select("item_id", text_ops.render(template, {
                   "context": F.coalesce("context", F.lit("")), "question": F.col("question")})
                   .alias("prompt")))
    answers = generate(prompts, "prompt", generator)
    return answers.join(sources, "item_id", "left").select("item_id", "answer", "sources", "prompt")


def generate(df: DataFrame, prompt: str, generator: Callable[[], Callable],
             out: str = "answer") -> DataFrame:
    """Completions for a prompt column from a loaded generator (list of prompts -> list of texts)."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    token = model_token(generator)

    def gen(b: pd.DataFrame) -> pd.DataFrame:
        return b.assign(**{out: list(loaded(token, generator)(b[prompt].fillna("").tolist()))})

    return map_batches(df, lambda: gen, f"{schema}, `{out}` string")


def prompt_chain(df: DataFrame, inputs: dict[str, str], steps: Sequence[tuple[str, str]],
                 generator: Callable[[], Callable], stop: str = "<END>") -> DataFrame:
    """Run templates in order; each step's cleaned output fills later templates.

    ``inputs`` maps placeholder names to columns of ``df``; ``steps`` are
    (output name, template) pairs.  Every step's prompt and cleaned output
    are kept as columns.
    """
    values = {name: F.col(col) for name, col in inputs.items()}
    out = df
    for name, template in steps:
        out = out.withColumn(f"{name}_prompt", text_ops.render(template, values))
        out = generate(out, f"{name}_prompt", generator, f"{name}_raw")
        out = out.withColumn(name, text_ops.clean_completion(f"{name}_raw", stop)).drop(f"{name}_raw")
        values[name] = F.col(name)
    return out
