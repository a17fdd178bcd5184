"""Parameter sets and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Economics:
    """Flat price and margin per unit, and the promotion assumptions."""

    price: float = 5.0
    margin: float = 0.30
    discount: float = 0.10
    uplift: float = 0.15
    budget: float = 1500.0


@dataclass(frozen=True)
class Mining:
    """Basket mining settings."""

    top_n: int = 100
    min_support: float = 0.005
    min_confidence: float = 0.05
    min_lift: float = 1.1
    max_len: int = 3
    algorithm: str = "apriori"


# Minimum supports compared by the support sweep.
SWEEP_SUPPORTS = (0.001, 0.002, 0.003, 0.005, 0.0075, 0.01)


@dataclass(frozen=True)
class Recommend:
    """Cart recommendation settings."""

    mode: str = "diversified"
    staple_terms: tuple[str, ...] = field(default=("banana",))
    top_k: int = 8
    diverse_head: int = 3


@dataclass(frozen=True)
class Models:
    """Reorder classifier settings."""

    seed: int = 42
    test_fraction: float = 0.20
    sample_cap: int = 60000
    knn_k: int = 7
    tree_depth: int = 10
    forest_trees: int = 90
    forest_depth: int = 12
