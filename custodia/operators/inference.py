"""Batch inference with a text model the caller supplies, with per-row errors and token counts.

The model is any Python callable ``list[str] -> list[str]``. It runs inside
a pandas UDF, so prompts travel to Python in Arrow batches and each executor
calls the model once per batch; a row whose call fails gets an error and no
output instead of failing the job. Token counts are computed in the JVM
from the prompt and output texts (runs of word characters and single
punctuation marks), so they are the same for every model.
"""

from __future__ import annotations

from typing import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

TextModel = Callable[[Sequence[str]], Sequence[str]]


def first_words_model(n: int = 12) -> TextModel:
    """A stand-in model that answers with the first ``n`` words of each prompt."""
    def model(prompts):
        return [" ".join(p.split()[:n]) for p in prompts]
    return model


def token_count(text: Column) -> Column:
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(r"\w+|[^\w\s]"), 0)), F.lit(0)).cast("bigint")


def _model_udf(model: TextModel):
    @pandas_udf("output string, error string")
    def run(prompts: pd.Series) -> pd.DataFrame:
        outputs, errors = [None] * len(prompts), [None] * len(prompts)
        todo = [i for i, p in enumerate(prompts) if p is not None]
        try:
            answers = list(model([prompts.iloc[i] for i in todo]))
            if len(answers) != len(todo):
                raise ValueError(f"model returned {len(answers)} answers for {len(todo)} prompts")
            for i, a in zip(todo, answers):
                outputs[i] = a
        except Exception:
            for i in todo:
                try:
                    outputs[i] = list(model([prompts.iloc[i]]))[0]
                except Exception as e:
                    errors[i] = f"{type(e).__name__}: {e}"
        for i, p in enumerate(prompts):
            if p is None:
                errors[i] = "empty prompt"
        return pd.DataFrame({"output": outputs, "error": errors})
    return run


def batch_infer(prompts: DataFrame, model: TextModel, prompt_col: str = "prompt",
                allowed: Column | None = None, denied_reason: Column | None = None) -> DataFrame:
    """``prompts`` plus ``output``, ``error``, ``prompt_tokens``, ``completion_tokens``, ``total_tokens``.

    Rows where ``allowed`` is false are not sent to the model; their error is
    ``denied_reason`` (or 'denied').
    """
    ok = F.lit(True) if allowed is None else F.coalesce(allowed, F.lit(False))
    reason = F.lit("denied") if denied_reason is None else denied_reason
    sent = F.when(ok, F.col(prompt_col))
    res = prompts.withColumn("__sent", sent).withColumn("__res", _model_udf(model)(F.col("__sent")))
    out = res.select(
        *prompts.columns,
        F.col("__res.output").alias("output"),
        F.when(ok, F.col("__res.error")).otherwise(reason).alias("error"),
        F.when(ok, token_count(F.col(prompt_col))).otherwise(F.lit(0).cast("bigint")).alias("prompt_tokens"),
        token_count(F.col("__res.output")).alias("completion_tokens"))
    return out.withColumn("total_tokens", F.col("prompt_tokens") + F.col("completion_tokens"))
