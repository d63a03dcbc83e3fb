"""Detect step changes in a station's daily difference from its reference, allowing for its annual cycle."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from skyledger.models.seasonal import DAYS_PER_YEAR
from skyledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Converts the median absolute deviation (MAD) of Gaussian noise to its standard deviation.
_MAD_SCALE_FACTOR = 1.4826
_SPIKE_THRESHOLD_SIGMAS = 5.0
# Weight, in days, of the ridge prior that shrinks the annual cycle towards zero for short records.
_CYCLE_PRIOR_DAYS = 1.0


@dataclass(frozen=True)
class ShiftCriteria:
    """Thresholds for a persistent shift. There is no maximum size; faults are identified by duration."""

    radius_km: float = 100.0
    min_neighbours: int = 2
    min_shift_c: float = 1.0
    min_standard_errors: float = 5.0
    # Minimum number of days with a reading needed to form a separate level.
    min_level_days: int = 20
    # A level that reverts towards the previous one within this many days is a transient fault.
    lasting_days: int = 150


def annual_harmonics(days: np.ndarray) -> np.ndarray:
    """Return the first two annual harmonics at each day number."""
    angles = np.outer(days, [1, 2]) * (2 * np.pi / DAYS_PER_YEAR)
    return np.hstack([np.cos(angles), np.sin(angles)])


def build_design_matrix(days: np.ndarray, starts: list[int]) -> np.ndarray:
    """Build one row per day with the annual harmonics, an intercept and a step indicator per start."""
    return np.column_stack(
        [annual_harmonics(days), days[:, None] >= [-np.inf, *starts]]
    )


class StepFit:
    """Least-squares fit of `values` to an annual cycle, an intercept, and a step at each day in `starts`."""

    def __init__(self, days: np.ndarray, values: np.ndarray, starts: list[int]):
        self.days, self.starts = days, sorted(starts)
        design = build_design_matrix(days, self.starts)
        prior = np.sqrt(_CYCLE_PRIOR_DAYS) * np.eye(4, design.shape[1])
        q, r = np.linalg.qr(np.vstack([design, prior]))
        self._basis = q[: len(days)]
        self.weights = np.linalg.lstsq(r, self._basis.T @ values)[0]
        self.sizes = self.weights[5:]
        self.residuals = values - self(days)

    def __call__(self, days: np.ndarray) -> np.ndarray:
        return build_design_matrix(days, self.starts) @ self.weights

    def best_new_step(self, min_segment_size: int) -> tuple[int, float, float]:
        """Return the day, size and explained sum of squares of the best additional step.

        Each segment keeps at least `min_segment_size` values. Cumulative sums evaluate all days at once.
        """
        indices = np.arange(len(self.days))
        boundaries = np.array(
            [0, *np.searchsorted(self.days, self.starts), len(indices)]
        )
        is_candidate = (
            np.abs(indices[:, None] - boundaries).min(axis=1) >= min_segment_size
        )
        residual_sums = np.cumsum(self.residuals[::-1])[::-1] * is_candidate
        projection_sq_norms = np.square(np.cumsum(self._basis[::-1], axis=0)[::-1]).sum(
            axis=1
        )
        sizes = residual_sums / np.maximum(
            len(indices) - indices - projection_sq_norms, 1e-6
        )
        best = np.argmax(sizes * residual_sums)
        return int(self.days[best]), sizes[best], sizes[best] * residual_sums[best]

    def noise_variance(self, block_size: int) -> float:
        """Estimate the long-run noise variance per day, which is higher for autocorrelated residuals.

        It uses the median change between consecutive blocks, so undetected steps have little effect.
        """
        block_means = (
            self.residuals[: len(self.residuals) // block_size * block_size]
            .reshape(-1, block_size)
            .mean(axis=1)
        )
        median_abs_diffs = (
            np.median(np.abs(np.diff(series)))
            for series in (self.residuals, block_means * block_size**0.5)
        )
        return (_MAD_SCALE_FACTOR * max(median_abs_diffs)) ** 2 / 2


def is_inlier(values: np.ndarray, criteria: ShiftCriteria) -> np.ndarray:
    """Return False for outliers from the rolling median, which tracks persistent level shifts."""
    window = pd.Series(values).rolling(
        2 * criteria.min_level_days - 1, center=True, min_periods=1
    )
    deviations = np.abs(values - window.median().to_numpy())
    return deviations <= max(
        _SPIKE_THRESHOLD_SIGMAS * _MAD_SCALE_FACTOR * np.median(deviations),
        criteria.min_shift_c,
    )


def detect_change_points(
    days: np.ndarray, values: np.ndarray, starts: list[int], criteria: ShiftCriteria
):
    """Return `starts` plus all significant new steps, and the sum of squares explained by the best new one.

    Uses binary segmentation: each step splits a segment, and both parts are searched again. A step
    detected before its neighbour lands between the two, so all are re-estimated after each detection.
    """
    max_gain = 0.0
    while len(days) >= 2 * criteria.min_level_days:
        fit = StepFit(days, values, starts)
        day, size, gain = fit.best_new_step(criteria.min_level_days)
        variance = fit.noise_variance(criteria.min_level_days // 2)
        if (
            abs(size) < criteria.min_shift_c
            or gain < criteria.min_standard_errors**2 * variance
        ):
            break
        starts = [*starts, day]
        max_gain = max(max_gain, gain)
        for _ in range(2 * len(starts)):
            old_start, *starts = starts
            day, _, gain = StepFit(days, values, starts).best_new_step(
                criteria.min_level_days
            )
            starts.append(day if gain else old_start)
    return starts, max_gain


def fit_persistent_steps(
    days: np.ndarray, values: np.ndarray, starts: list[int], criteria: ShiftCriteria
) -> StepFit:
    """Fit the steps, excluding days within transient faults and any steps that are then too small."""
    while starts := [start for start in starts if days[0] < start <= days[-1]]:
        fit = StepFit(days, values, starts)
        starts, sizes = fit.starts, np.abs(fit.sizes)
        is_transient = (fit.sizes[:-1] * fit.sizes[1:] < 0) & (
            np.diff(starts) < criteria.lasting_days
        )
        if sizes.min() < criteria.min_shift_c:
            del starts[sizes.argmin()]
        elif is_transient.any():
            fault_index = np.argmax(np.minimum(sizes[:-1], sizes[1:]) * is_transient)
            valid_mask = (days < starts.pop(fault_index)) | (
                days >= starts[fault_index]
            )
            days, values = days[valid_mask], values[valid_mask]
        else:
            break
    return StepFit(days, values, starts)
