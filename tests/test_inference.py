"""Batch inference with caller-supplied models, and what its log keeps."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from custodia.operators.inference import batch_infer
from custodia.plans import ai_governance, text


def test_one_failing_prompt_spares_the_others(spark):
    def shout(prompts):
        """A made-up model that refuses one prompt."""
        if "bad" in prompts:
            raise ValueError("refused")
        return [p.upper() for p in prompts]

    prompts = spark.createDataFrame([(1, "hello, you", True), (2, "bad", True), (3, None, True), (4, "secret", False), (5, "", True)],
                                    "id int, prompt string, may boolean").coalesce(1)
    rows = batch_infer(prompts, shout, allowed=F.col("may"), denied_reason=F.lit("no grant")).drop("prompt", "may").collect()
    assert sorted(map(tuple, rows)) == [
        (1, "HELLO, YOU", None, 3, 3, 6), (2, None, "ValueError: refused", 1, 0, 1), (3, None, "empty prompt", 0, 0, 0),
        (4, None, "no grant", 0, 0, 0), (5, "", None, 0, 0, 0)]


def test_only_granted_calls_run_and_none_is_logged_twice(spark, tiny, tmp_path):
    log = str(tmp_path / "log")
    rows = ai_governance.governed_prompt_inference(spark, tiny, log_target=log).collect()
    assert rows and all((r.output is None) == (r.error is not None) for r in rows)
    assert all(r.total_tokens == 0 for r in rows if not r.allowed)
    logged = spark.read.parquet(log).count()
    assert logged == sum(r.allowed for r in rows)
    ai_governance.governed_prompt_inference(spark, tiny, log_target=log)
    assert spark.read.parquet(log).count() == logged


def test_span_summary_and_vectors_of_transcripts(spark, tiny):
    spans = text.detect_pii_spans(spark, tiny).collect()
    tickets = Counter(category for category, _ in {(s.category, s.ticket_id) for s in spans})
    expected = sorted(((c, n, tickets[c]) for c, n in Counter(s.category for s in spans).items()), key=lambda r: (-r[1], r[0]))
    assert [tuple(r) for r in text.pii_summary(spark, tiny).collect()] == expected
    vectors = [r.embedding for r in text.embed_text(spark, tiny).collect() if r.embedding is not None]
    assert vectors and all(len(v) == 1024 and math.isclose(math.hypot(*v), 1, abs_tol=1e-5) for v in vectors)
