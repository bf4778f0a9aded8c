"""Seller ratings that control for the competitors each seller faced and the flights it offered.

Both models depend on the history only through aggregates per seller pair, so the offers are
scanned once and the solver iterations never re-read them.
"""

from collections.abc import Callable

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farewatch.operators.pairwise import PairArrays, PairTable, minimize
from farewatch.plans.market.sellers import pairwise_seller_totals


def seller_price_index(offers: DataFrame) -> DataFrame:
    """Compute each seller's price index relative to others in the same searches, where 100 is the geometric mean.

    Fits log price = search effect + seller effect by least squares, with a unit L2 penalty on the
    seller effects. Eliminating the search effects leaves a quadratic objective in the seller effects alone.
    """
    pair_table = PairTable(pairwise_seller_totals(offers))

    def compute_derivatives(effects: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def compute_pair_terms(pairs: PairArrays) -> list[tuple]:
            residual = (
                pairs["share"] * (effects[pairs["a"]] - effects[pairs["b"]])
                - pairs["share_log_ratio"]
            )
            return [(residual, -residual), (pairs["share"], pairs["share"])]

        gradient, hessian_diag = pair_table.sums(compute_pair_terms, 2)
        return gradient + effects, hessian_diag + 1

    fitted = pair_table.per_player(
        price_index=100 * np.exp(minimize(compute_derivatives, len(pair_table.players)))
    )
    return fitted.select(
        col("player").alias("seller"), col("n_met").alias("n_searches"), "price_index"
    )


def seller_strength(offers: DataFrame) -> DataFrame:
    """Compute each seller's games, wins and Bradley-Terry strength. The cheaper of two sellers in a search wins.

    A tie counts as half a win. One tied game per seller pair is added as a prior, so the rating is finite
    even for a seller that never lost. Strengths are maximum likelihood estimates, normalized to sum to 1.
    """
    pair_table = PairTable(pairwise_seller_totals(offers))
    n_sellers = len(pair_table.players)
    n_games, wins = pair_table.sums(
        lambda pairs: [(pairs["n_met"], pairs["n_met"]), _win_counts(pairs)], 2
    )

    def compute_derivatives(ratings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def compute_pair_terms(pairs: PairArrays) -> list[tuple]:
            diff, (wins_a, wins_b) = ratings[pairs["a"]] - ratings[
                pairs["b"]
            ], _win_counts(pairs)
            residual = wins_b * _sigmoid(diff) - wins_a * _sigmoid(-diff)
            weight = pairs["n_met"] * _sigmoid_derivative(diff)
            return [(residual, -residual), (weight, weight)]

        gradient, hessian_diag = pair_table.sums(compute_pair_terms, 2)
        prior_grad = _sum_over_all_sellers(ratings, _sigmoid) - n_sellers / 2
        return (
            gradient + prior_grad - prior_grad.mean(),
            hessian_diag + _sum_over_all_sellers(ratings, _sigmoid_derivative),
        )

    odds = np.exp(minimize(compute_derivatives, n_sellers))
    fitted = pair_table.per_player(
        n_games=n_games.astype(np.int64), wins=wins, strength=odds / odds.sum()
    )
    return fitted.select(col("player").alias("seller"), "n_games", "wins", "strength")


def _win_counts(pairs: PairArrays) -> tuple[np.ndarray, np.ndarray]:
    wins_a = pairs["a_lower"] + pairs["n_ties"] / 2
    return wins_a, pairs["n_met"] - wins_a


def _sigmoid(lead: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-lead))


def _sigmoid_derivative(lead: np.ndarray) -> np.ndarray:
    return _sigmoid(lead) * _sigmoid(-lead)


def _sum_over_all_sellers(
    ratings: np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each seller, sum `func` of its rating difference to every seller, without enumerating all pairs.

    The sum is a smooth function of the seller's own rating, so Chebyshev interpolation on a few nodes
    matches it to near machine precision.
    """
    low, high = ratings.min() - 1, ratings.max() + 1

    def compute_exact_sums(points: np.ndarray) -> np.ndarray:
        return np.array([func(point - ratings).sum() for point in points])

    return Chebyshev.interpolate(
        compute_exact_sums, 16 + int(6 * (high - low)), [low, high]
    )(ratings)
