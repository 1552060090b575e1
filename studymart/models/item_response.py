"""Expectation-maximization (EM) for the continuous response model, distributed over blocks of attempts.

Each iteration aggregates attempts by student to estimate abilities (E step), then by quiz to estimate each
quiz's intercept, slope and noise variance (M step). Only the quiz parameters are persisted between iterations.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, when

from studymart.models.blocks import Block, DistributedBlocks
from studymart.sources.files import OwnFolder
from studymart.sources.scratch import observe_metrics, stage

# Number of pseudo-observations used to shrink each estimate towards the global mean.
PRIOR_WEIGHT = 5
MIN_VARIANCE = 1e-4

_ITEMS, _PROGRESS = "items", "progress"


def fit(
    blocks: DistributedBlocks,
    id_type: str,
    tolerance: float,
    max_iterations: int,
    folder: OwnFolder,
    logger: logging.Logger,
) -> tuple[DataFrame, float]:
    """Fit the model and return the quiz and student ``estimates`` and the retake gain.

    The returned DataFrame must be consumed before the blocks are released.

    Abilities are rescaled to mean 0 and variance 1 after every iteration, since plain EM converges
    to that scale only slowly (parameter expansion; Liu, Rubin and Wu, 1998).
    """
    moments = blocks.visit(
        _compute_moments,
        schema="tries long, result double, square double, practice double",
    )
    mean, mean_square, mean_practice = moments.select(
        *(F.sum(name) / F.sum("tries") for name in moments.columns[1:])
    ).first()
    output_schema = (
        f"entity string, entity_id {id_type}, responses long, estimates array<double>"
    )
    if mean is None:
        return moments.sparkSession.createDataFrame([], output_schema), 0.0
    model = _Model(mean, max(mean_square - mean**2, MIN_VARIANCE), mean_practice)
    item_params = stage(
        blocks.visit(model.first_items, blocks.visit(_send_quiz_results)), folder=folder
    )
    is_progress = col("topic") == _PROGRESS
    progress_reports = sort_array(collect_list(when(is_progress, col("data"))))
    for _ in range(max_iterations):
        with blocks.exchange(
            item_params, model.send_evidence, model.send_abilities, model.send_quiz_sums
        ) as messages:
            updates, observation = observe_metrics(
                blocks.visit(model.next_items, *messages), reports=progress_reports
            )
            item_params = stage(updates.filter(~is_progress), folder=folder)
        model, max_delta = model.advanced(
            np.array([np.frombuffer(report) for report in observation.get["reports"]])
        )
        logger.debug("calibration moved by %g", max_delta)
        if max_delta < tolerance:
            break
    else:
        logger.warning(
            "calibration has not converged after %d iterations", max_iterations
        )
    messages = [item_params, blocks.visit(model.send_final_sums, item_params)]
    return blocks.visit(model.estimates, *messages, schema=output_schema), model.gain


class _BlockAttempts:
    """A block's attempts as arrays, with ``student`` and ``quiz`` encoded as indices into the block's keys."""

    def __init__(self, block: Block):
        student_idx, quiz_idx = (
            block[key][1].astype(np.intp) for key in ("student_id", "quiz_id")
        )
        score, practice = (np.take(*block[name]) for name in ("score", "practice"))
        lookup_keys, max_scores = block["on_offer"]
        row_idx, lookup_idx = slice(None), quiz_idx
        if len(lookup_keys) > len(block.keys("quiz_id")):
            # Match join semantics for duplicate keys: repeat each attempt once per matching quiz row.
            match_counts = np.bincount(lookup_keys)[quiz_idx]
            row_idx = np.repeat(np.arange(len(quiz_idx)), match_counts)
            lookup_idx = (
                np.searchsorted(lookup_keys, quiz_idx)
                - np.cumsum(match_counts)
                + match_counts
            )[row_idx] + np.arange(len(row_idx))
        self.student = student_idx[row_idx]
        self.quiz = quiz_idx[row_idx]
        self.practice = practice[row_idx]
        self.result = np.clip(score[row_idx] / max_scores[lookup_idx], 0.0, 1.0)


def _sum_by_key(key_indices: np.ndarray, *values: np.ndarray | None) -> np.ndarray:
    """Return one row per key with the sum of each value array. Pass None to count attempts."""
    return np.column_stack(
        [np.bincount(key_indices, value) for value in values]
    ).astype(float)


def _compute_moments(block: Block) -> pa.Table:
    attempts = _BlockAttempts(block)
    sums = {
        "result": attempts.result.sum(),
        "square": (attempts.result**2).sum(),
        "practice": attempts.practice.sum(),
    }
    return pa.Table.from_pylist([{"tries": len(attempts.result), **sums}])


def _aggregate_quiz_results(block: Block) -> np.ndarray:
    attempts = _BlockAttempts(block)
    return _sum_by_key(attempts.quiz, None, attempts.result)


def _send_quiz_results(block: Block) -> pa.Table:
    return block.to_homes("quiz_id", _aggregate_quiz_results(block))


def _make_smoother(counts: np.ndarray) -> Callable[[np.ndarray, float], np.ndarray]:
    return lambda total, prior: (total + PRIOR_WEIGHT * prior) / (counts + PRIOR_WEIGHT)


def _compute_posterior(evidence: np.ndarray) -> np.ndarray:
    """Return the posterior mean and variance of each student's ability."""
    precision = 1 + evidence[:, 1]
    return np.column_stack([evidence[:, 0] / precision, 1 / precision])


def _send_item_parameters(block: Block, *parameters: np.ndarray | float) -> pa.Table:
    item_params = np.column_stack(np.broadcast_arrays(*parameters))
    return pa.concat_tables(
        [
            block.letters(_ITEMS, [block.number], [item_params]),
            block.to_guests("quiz_id", item_params),
        ]
    )


@dataclass(frozen=True)
class _Model:
    """Global parameters shared by all quizzes, and the per-block EM steps that use them."""

    mean: float
    variance: float
    mean_practice: float
    gain: float = 0.0
    centre: float = 0.0
    spread: float = 1.0

    def first_items(self, block: Block) -> pa.Table:
        """Initialize the item parameters so that ability and noise each explain half of the variance."""
        counts, totals = block.plus_guests("quiz_id", _aggregate_quiz_results(block)).T
        return _send_item_parameters(
            block,
            _make_smoother(counts)(totals, self.mean),
            (self.variance / 2) ** 0.5,
            self.variance / 2,
        )

    def send_evidence(self, block: Block) -> pa.Table:
        return block.to_homes(
            "student_id", self._evidence(block, _BlockAttempts(block))
        )

    def send_abilities(self, block: Block) -> pa.Table:
        return block.to_guests(
            "student_id", self._home_abilities(block, _BlockAttempts(block))
        )

    def send_quiz_sums(self, block: Block) -> pa.Table:
        return block.to_homes("quiz_id", self._quiz_sums(block)[0])

    def next_items(self, block: Block) -> pa.Table:
        """Run the M step: regress each quiz's scores on student ability, accounting for posterior variance."""
        sums, posteriors = self._quiz_sums(block)
        # Sufficient statistics: sums and cross-products of ability (a), score minus retake gain (v) and practice (p).
        counts, a, aa, v, vv, av, p, pp, ap, pv = block.plus_guests("quiz_id", sums).T
        smooth = _make_smoother(counts)
        prior_slope = (self.variance / 2) ** 0.5
        prior_mean = self.mean - self.gain * self.mean_practice
        mean_ability = smooth(a, 0.0)
        mean_score = smooth(v, prior_mean)
        ability_variance = smooth(aa, 1.0) - mean_ability**2
        score_variance = smooth(vv, prior_mean**2 + self.variance) - mean_score**2
        covariance = smooth(av, prior_slope) - mean_ability * mean_score
        # Floor the slope so that a quiz with no discrimination still has a finite difficulty.
        slope = np.maximum(covariance / ability_variance, prior_slope / 10)
        intercept = mean_score - slope * mean_ability
        noise_variance = (
            score_variance - 2 * slope * covariance + slope**2 * ability_variance
        )

        is_owned = block.is_home("quiz_id")
        max_delta = np.abs(
            np.column_stack([intercept, slope]) - block.received(_ITEMS, 3)[:, :2]
        )[is_owned].max(initial=0.0)
        gain_numerator = (pv + self.gain * pp - intercept * p - slope * ap)[
            is_owned
        ].sum()
        abilities, posterior_variance = posteriors[block.is_home("student_id")].T
        ability_sum_sq = (abilities**2 + posterior_variance).sum()
        block_stats = np.array(
            [
                max_delta,
                gain_numerator,
                pp[is_owned].sum(),
                len(abilities),
                abilities.sum(),
                ability_sum_sq,
            ]
        )
        report = block.letters(_PROGRESS, [block.number], [block_stats])
        return pa.concat_tables(
            [_send_item_parameters(block, intercept, slope, noise_variance), report]
        )

    def advanced(self, block_stats: np.ndarray) -> tuple["_Model", float]:
        """Return the updated model and largest parameter change, given the block statistics from ``next_items``."""
        gain_numerator, practice_sum_sq, num_students, ability_sum, ability_sum_sq = (
            block_stats[:, 1:].sum(axis=0).tolist()
        )
        gain = gain_numerator / (practice_sum_sq + PRIOR_WEIGHT)
        mean_ability = ability_sum / num_students
        model = replace(
            self,
            gain=gain,
            centre=mean_ability,
            spread=(ability_sum_sq / num_students - mean_ability**2) ** 0.5,
        )
        return model, max(block_stats[:, 0].max().item(), abs(gain - self.gain))

    def send_final_sums(self, block: Block) -> pa.Table:
        return pa.concat_tables(
            block.to_homes(key, sums) for key, sums in self._final_sums(block).items()
        )

    def estimates(self, block: Block) -> pa.Table:
        """Return each quiz's intercept, slope and noise variance, and each student's posterior mean and variance."""
        totals = {
            key: block.plus_guests(key, sums)
            for key, sums in self._final_sums(block).items()
        }

        def build_entity_table(entity: str, key: str, values: np.ndarray) -> pa.Table:
            columns = {
                "entity": pa.repeat(entity, len(values)),
                "entity_id": block.keys(key),
                "responses": totals[key][:, -1].astype(np.int64),
                "estimates": pa.ListArray.from_arrays(
                    np.arange(len(values) + 1) * values.shape[1], values.ravel()
                ),
            }
            return pa.table(columns).filter(block.is_home(key))

        student_estimates = build_entity_table(
            "student", "student_id", _compute_posterior(totals["student_id"])
        )
        return pa.concat_tables(
            [
                build_entity_table("quiz", "quiz_id", self._items(block)),
                student_estimates,
            ]
        )

    def _items(self, block: Block) -> np.ndarray:
        intercept, slope, noise_variance = block.as_at_home(
            "quiz_id", block.received(_ITEMS, 3)
        ).T
        return np.column_stack(
            [intercept + self.centre * slope, self.spread * slope, noise_variance]
        )

    def _evidence(self, block: Block, attempts: _BlockAttempts) -> np.ndarray:
        intercept, slope, noise_variance = self._items(block).T
        residual = (
            attempts.result - self.gain * attempts.practice - intercept[attempts.quiz]
        )
        return _sum_by_key(
            attempts.student,
            (slope / noise_variance)[attempts.quiz] * residual,
            (slope * slope / noise_variance)[attempts.quiz],
        )

    def _home_abilities(self, block: Block, attempts: _BlockAttempts) -> np.ndarray:
        return _compute_posterior(
            block.plus_guests("student_id", self._evidence(block, attempts))
        )

    def _quiz_sums(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        attempts = _BlockAttempts(block)
        posteriors = block.as_at_home(
            "student_id", self._home_abilities(block, attempts)
        )
        a, posterior_variance = (values[attempts.student] for values in posteriors.T)
        p = attempts.practice
        v = attempts.result - self.gain * attempts.practice
        return (
            _sum_by_key(
                attempts.quiz,
                None,
                a,
                a * a + posterior_variance,
                v,
                v * v,
                a * v,
                p,
                p * p,
                a * p,
                p * v,
            ),
            posteriors,
        )

    def _final_sums(self, block: Block) -> dict[str, np.ndarray]:
        attempts = _BlockAttempts(block)
        student_sums = np.hstack(
            [self._evidence(block, attempts), _sum_by_key(attempts.student, None)]
        )
        return {"quiz_id": _sum_by_key(attempts.quiz, None), "student_id": student_sums}
