"""Hyperparameter search across model families, within a time budget."""

from __future__ import annotations

import logging
import random
import threading
import time
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException

from pricing_lake.models.learners import (
    MODEL_SEED,
    BoostedTrees,
    Learner,
    RandomForest,
    Ridge,
)
from pricing_lake.models.tracking import Experiment, Run
from pricing_lake.models.trials import TrainingData, choose_fit_parallelism
from pricing_lake.sources.commits import utc_now

logger = logging.getLogger(__name__)

BASELINE_LEARNERS = (Ridge(), RandomForest(), BoostedTrees())

_CANCEL_INTERVAL_SECONDS = 0.05

# Candidate hyperparameter values for each model family.
SEARCH_SPACE = {
    Ridge: {"penalty": (0.001, 0.01, 0.1, 1.0)},
    RandomForest: {
        "max_depth": (6, 8, 10, 12),
        "max_features": (0.3, 0.5, 0.8),
        "min_samples_leaf": (5, 20, 50),
    },
    BoostedTrees: {
        "num_trees": (12, 20),
        "max_depth": (3, 4, 5),
        "step_size": (0.2, 0.4, 0.6),
        "min_samples_leaf": (5, 20),
    },
}


def search_models(
    data: TrainingData,
    experiment: Experiment,
    budget_seconds: float,
    starting_points: Sequence[Learner] = BASELINE_LEARNERS,
    seed: int = MODEL_SEED,
) -> Run:
    """Evaluate each starting point, then variations of the best so far, and return the best run.

    Trials run concurrently and are ranked by validation error, until the time budget or the
    candidates run out. Trials still running at the deadline are cancelled. If none has a score by
    then, the search continues until one does. Every trial is logged as FINISHED, KILLED, or FAILED
    with its error.
    """
    spark = data.rows.sparkSession
    job_group = f"search-{uuid.uuid4().hex}"
    deadline = time.monotonic() + budget_seconds
    rng = random.Random(seed)
    runs: dict[Learner, Run] = {}
    running: dict[Future[Run], Learner] = {}
    parallelism = choose_fit_parallelism(data.num_partitions)
    stop_event = threading.Event()

    def run_trial(learner: Learner) -> Run:
        started_at = utc_now()
        spark.sparkContext.setJobGroup(job_group, repr(learner), interruptOnCancel=True)
        try:
            return data.trial(learner)
        except (PySparkException, Py4JJavaError) as error:
            status = "KILLED" if stop_event.is_set() else "FAILED"
            logger.warning("the trial of %s ended as %s", learner, status)
            params = learner.params()
            return Run(
                learner.run_name, params, started_at, status=status, note=str(error)
            )

    def log_runs(completed: Iterable[Future[Run]]) -> None:
        if results := {running.pop(future): future.result() for future in completed}:
            experiment.log(*results.values())
            runs.update(results)

    with ThreadPoolExecutor(parallelism) as pool:
        while (seconds_left := deadline - time.monotonic()) > 0 or not _rank_learners(
            runs
        ):
            for learner in _get_untried_learners(runs, starting_points, rng):
                if len(running) < parallelism and learner not in running.values():
                    thread_target = inheritable_thread_target(spark)(run_trial)
                    running[pool.submit(thread_target, learner)] = learner
            if not running:
                break
            log_runs(
                wait(
                    running, seconds_left if seconds_left > 0 else None, FIRST_COMPLETED
                ).done
            )
        stop_event.set()
        # A trial may be between Spark jobs, so keep cancelling until all trials have stopped.
        while wait(running, _CANCEL_INTERVAL_SECONDS).not_done:
            spark.sparkContext.cancelJobGroup(job_group)
        log_runs(list(running))
    ranking = _rank_learners(runs)
    if not ranking:
        raise RuntimeError("no trial produced a model with a validation score")
    return runs[ranking[0]]


def _get_untried_learners(
    runs: dict[Learner, Run], starting_points: Sequence[Learner], rng: random.Random
) -> list[Learner]:
    """Return untried learners: starting points, then variations of scored trials, best first."""
    candidates = list(starting_points)
    for learner in _rank_learners(runs):
        candidates += _generate_variations(learner, rng)
    return [learner for learner in dict.fromkeys(candidates) if learner not in runs]


def _rank_learners(runs: dict[Learner, Run]) -> list[Learner]:
    scored = [learner for learner, run in runs.items() if "val_mse" in run.metrics]
    return sorted(scored, key=lambda learner: runs[learner].metrics["val_mse"])


def _generate_variations(learner: Learner, rng: random.Random) -> list[Learner]:
    """Return all single-hyperparameter variations of the learner, in random order."""
    grid = SEARCH_SPACE.get(type(learner), {})
    variations = [
        replace(learner, **{name: v}) for name, values in grid.items() for v in values
    ]
    return rng.sample(variations, len(variations))
