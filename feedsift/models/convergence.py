"""Stopping criteria for iterative model training."""

import logging
from typing import NamedTuple

logger = logging.getLogger(__name__)


class ConvergenceCriteria(NamedTuple):
    """Stop training when the change between iterations falls below ``tolerance``.

    ``max_steps`` is only a safeguard against non-convergence; reaching it logs a warning.
    """

    tolerance: float = 1e-5
    max_steps: int = 1000

    @property
    def settings(self) -> dict[str, float]:
        """The criteria as Spark ML estimator parameters."""
        return {"tol": self.tolerance, "maxIter": self.max_steps}

    def check(self, name: str, iterations: int) -> None:
        """Log a warning if training reached the iteration limit."""
        if iterations >= self.max_steps:
            logger.warning(
                "%s did not settle to %g in %d steps", name, self.tolerance, iterations
            )
