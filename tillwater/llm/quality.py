"""Judging texts by a cascade of rules, in which a rejected text meets no further rule.

All rules are first timed on a sample. They are then ordered by the texts they reject per second,
each time counting only the texts that the rules before have let through.
"""

import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tillwater.llm.quality_rules import DEFAULT_RULES, Metric, Rule, Texts
from tillwater.llm.rows import with_row_keys
from tillwater.llm.words import slice_batches

_CLOCK_RESOLUTION = 1e-9


@dataclass(frozen=True)
class Profile:
    """Each rule's CPU ``seconds`` on a sample, and how many texts broke each set of rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """The rules by rejections per cost. Ties keep their given order."""
        waiting, passing, ordered = list(rules), dict(self.outcomes), []

        def rejections_per_second(rule: Rule) -> float:
            rejected = sum(
                count for broken, count in passing.items() if rule.name in broken
            )
            return rejected / max(self.seconds[rule.name], _CLOCK_RESOLUTION)

        while waiting:
            ordered.append(best := max(waiting, key=rejections_per_second))
            waiting.remove(best)
            passing = {
                broken: n for broken, n in passing.items() if best.name not in broken
            }
        return ordered


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[Metric] = (),
    sample_size: int = 4096,
) -> DataFrame:
    """Each row's ``doc_id``, the measures in ``report``, ``kept`` and ``rejected_by``.

    A text is kept if, taken whole, it breaks no rule. The sample of about ``sample_size`` texts
    sets only the order of the rules, and so which of several broken rules ``rejected_by`` names.

    A null text counts as empty, which the default rules reject. Null and repeated ids are passed
    through, and other columns are ignored.
    """
    return run_cascade(
        docs, profile_rules(docs, rules, report, sample_size).order(rules), report
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[Metric] = (),
    sample_size: int = 4096,
) -> Profile:
    """Try every rule on a random sample. What ``report`` needs anyway costs a rule nothing."""

    def try_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts, _ = _compute_report_metrics(batch, report)
            broken = [[] for _ in range(len(batch))]
            seconds = []
            for rule in rules:
                fresh = texts.where(np.ones(len(batch), bool))
                began = time.thread_time()
                rejected = rule.rejects(fresh)
                seconds.append((time.thread_time() - began) / len(batch))
                for row in np.flatnonzero(rejected):
                    broken[row].append(rule.name)
            names = pa.array(broken, pa.list_(pa.string()))
            yield pa.record_batch({"broken": names, "seconds": [seconds] * len(batch)})

    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    tried = with_row_keys(sample).select("text")
    sums = array(*(F.sum(col("seconds")[number]) for number in range(len(rules))))
    outcomes = (
        tried.mapInArrow(try_all, "broken array<string>, seconds array<double>")
        .groupBy("broken")
        .agg(F.count("*").alias("texts"), sums.alias("seconds"))
        .collect()
    )
    return Profile(
        {
            rule.name: sum(row.seconds[at] for row in outcomes)
            for at, rule in enumerate(rules)
        },
        {frozenset(row.broken): row.texts for row in outcomes},
    )


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Metric] = ()
) -> DataFrame:
    """Like ``judge_quality``, with the rules in the given order."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts, measures = _compute_report_metrics(batch, report)
            passing = np.arange(len(batch))
            rejected_by = np.full(len(batch), None)
            for rule in rules:
                if len(passing) and (rejected := rule.rejects(texts)).any():
                    rejected_by[passing[rejected]] = rule.name
                    passing = passing[~rejected]
                    texts = texts.where(~rejected)
            names = pa.array(rejected_by, pa.string())
            verdict = {"kept": names.is_null(), "rejected_by": names}
            yield pa.record_batch({"doc_id": batch["doc_id"], **measures, **verdict})

    measured = "".join(f"{measure.__name__} long, " for measure in report)
    schema = f"doc_id long, {measured}kept boolean, rejected_by string"
    return with_row_keys(docs).select("doc_id", "text").mapInArrow(judge, schema)


def _compute_report_metrics(
    batch: pa.RecordBatch, report: Sequence[Metric]
) -> tuple[Texts, dict]:
    texts = Texts(batch["text"])
    return texts, {measure.__name__: texts[measure] for measure in report}
