"""Full refresh: build each model and validate its output before building downstream models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.operators.checks import (
    DataQualityError,
    describe_failures,
    failing_rows,
    run_checks,
)
from obslake.plans.curated import DEFAULT_RULES, CurationRules
from obslake.plans.models import MODELS, Model, RawLogs
from obslake.sources.warehouse import TableSpec, Warehouse, resolve_layer_name

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """Build result for one model: the attempt that wrote it, if any, and its failed checks."""

    model: Model
    attempt: int | None = None
    failures: Mapping[str, int] = field(default_factory=dict)

    @property
    def status(self) -> str:
        if self.attempt is None:
            return "skipped"
        return "failed" if self.failures else "passed"


class RebuildBlockedError(DataQualityError):
    """Raised when a model fails a check. `outcomes` lists which models passed, failed or were skipped."""

    def __init__(self, message: str, outcomes: Sequence[ModelResult]) -> None:
        super().__init__(message)
        self.outcomes = outcomes


def get_failing_rows_spec(model: Model) -> TableSpec:
    """Return the spec of the quarantine table that holds the failing rows from the last failed build of `model`."""
    return TableSpec(f"{model.table.name}_failing_rows", "quarantine")


class _RunRecord:
    """Persistent state of one run: a marker file per attempt, and one per model built and validated."""

    def __init__(self, warehouse: Warehouse, run_id: str) -> None:
        self._warehouse = warehouse
        self._notes = warehouse.run_folder(run_id)
        self.attempt = self._notes.count("attempt-*.json") + 1
        self._notes.add_note(f"attempt-{self.attempt}.json", {"run_id": run_id})

    def finished_by(self, model: Model) -> int | None:
        """Return the previous attempt whose build of `model` is still up to date, or None."""
        for attempt in range(self.attempt - 1, 0, -1):
            if self._notes.read_note(
                f"{model.table.name}-{attempt}.json"
            ) == self._versions(model):
                return attempt
        return None

    def mark_finished(self, model: Model) -> None:
        self._notes.add_note(
            f"{model.table.name}-{self.attempt}.json", self._versions(model)
        )

    def _versions(self, model: Model) -> dict[str, int]:
        return {
            spec.name: self._warehouse.table(spec).version()
            for spec in (model.table, *model.upstream)
        }


def rebuild(
    warehouse: Warehouse,
    raw_logs: RawLogs,
    models: Sequence[Model] = MODELS,
    rules: CurationRules = DEFAULT_RULES,
    run_id: str | None = None,
) -> list[ModelResult]:
    """Overwrite the tables of `models` in order, building each from its materialized upstream tables.

    Curated models have no upstream dependencies, so they are built in parallel.
    If a check fails, the model's table is kept, its failing rows are quarantined, all later models are
    skipped and `RebuildBlockedError` is raised. Call again with the same `run_id` to resume: a model that
    was already built and validated is rebuilt only if it or one of its inputs has been written since.
    """
    run_record = _RunRecord(warehouse, run_id or uuid.uuid4().hex)

    @inheritable_thread_target(warehouse.spark)
    def build_model(model: Model) -> ModelResult:
        if previous_attempt := run_record.finished_by(model):
            _log.info(
                "%s was finished by attempt %d", model.table.name, previous_attempt
            )
            return ModelResult(model, previous_attempt)
        model.build(warehouse, raw_logs, rules)
        output_df = warehouse.table(model.table).read()
        if failures := run_checks(output_df, model.checks):
            warehouse.table(get_failing_rows_spec(model)).replace(
                failing_rows(output_df, model.checks)
            )
        else:
            run_record.mark_finished(model)
            _log.info("%s built, %d checks passed", model.table.name, len(model.checks))
        return ModelResult(model, run_record.attempt, failures)

    results = {model.table: ModelResult(model) for model in models}
    root_models = [model for model in models if not model.upstream]
    with ThreadPoolExecutor() as pool:
        for batch in (root_models, *([model] for model in models if model.upstream)):
            results |= {
                result.model.table: result for result in pool.map(build_model, batch)
            }
            if failed := [result for result in results.values() if result.failures]:
                messages = (
                    describe_failures(result.model.table.name, result.failures)
                    for result in failed
                )
                raise RebuildBlockedError("; ".join(messages), list(results.values()))
    return list(results.values())


def check_models(warehouse: Warehouse, models: Sequence[Model] = MODELS) -> None:
    """Validate the published tables of `models` without rebuilding. Raise `DataQualityError` listing any failures."""
    results = {
        model.table.name: run_checks(warehouse.table(model.table).read(), model.checks)
        for model in models
    }
    if messages := [
        describe_failures(name, failures)
        for name, failures in results.items()
        if failures
    ]:
        raise DataQualityError("; ".join(messages))


def rebuild_report(warehouse: Warehouse, results: Sequence[ModelResult]) -> DataFrame:
    """Return one row per result, with metrics computed from its output table. Metrics are null for skipped models."""
    model_reports = [
        _compute_table_metrics(warehouse, result).select(
            F.lit(result.model.table.name).alias("model"),
            F.lit(resolve_layer_name(result.model.table.layer)).alias("layer"),
            F.lit(result.status).alias("status"),
            F.lit(result.attempt).cast("int").alias("attempt"),
            F.lit(0 if result.status == "skipped" else len(result.model.checks)).alias(
                "checks_run"
            ),
            F.lit(len(result.failures)).alias("checks_failed"),
            "*",
        )
        for result in results
    ]
    return reduce(DataFrame.unionByName, model_reports)


def _compute_table_metrics(warehouse: Warehouse, result: ModelResult) -> DataFrame:
    metric_names = ("row_count", "n_stations", "null_cells", "failing_rows")
    if result.status == "skipped":
        return warehouse.spark.range(1, numPartitions=1).select(
            *(F.lit(None).cast("bigint").alias(name) for name in metric_names)
        )
    output_df = warehouse.table(result.model.table).read()
    null_cells = F.count("*") * len(output_df.columns) - sum(
        F.count(name) for name in output_df.columns
    )
    station_counts = output_df.groupBy("station_id").agg(
        F.count("*").alias("n_rows"), null_cells.alias("n_null")
    )
    n_failing = F.lit(0).cast("bigint")
    if result.failures:
        n_failing = (
            warehouse.table(get_failing_rows_spec(result.model))
            .read()
            .agg(F.count("*"))
            .scalar()
        )
    totals = station_counts.agg(
        F.zeroifnull(F.sum("n_rows")),
        F.count("station_id"),
        F.zeroifnull(F.sum("n_null")),
    )
    return totals.select("*", n_failing).toDF(*metric_names)
