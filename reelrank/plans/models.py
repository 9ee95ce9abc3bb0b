"""Model persistence: training jobs save models and serving jobs load them."""

from collections.abc import Sequence

from reelrank.defaults import SERVING_RANK
from reelrank.errors import MissingModelError
from reelrank.operators.model import FactorModel, ModelSet
from reelrank.sources.dataset import SCHEMAS, Dataset, save_factors
from reelrank.sources.literals import create_literal_df
from reelrank.sources.tables import Store

USERS, MOVIES = "user_factors", "movie_factors"


def select_stored_model(
    data: Dataset,
    rank: int | None = None,
    default_rank: int = SERVING_RANK,
    sides: Sequence[str] = (USERS, MOVIES),
) -> FactorModel:
    """Load the stored model for ``rank``, defaulting to the rank saved by a training job, then to ``default_rank``.

    Only the factor tables in ``sides`` are read; an omitted table is left empty.
    Raises ``MissingModelError`` if an explicitly requested rank is not found.
    """
    factor_tables = (
        (
            getattr(data, side)
            if side in sides
            else create_literal_df(data.spark, [], SCHEMAS[side])
        )
        for side in (USERS, MOVIES)
    )
    model = ModelSet(*factor_tables).of_rank(
        (data.saved_rank or default_rank) if rank is None else rank
    )
    if rank is not None and model.movies.isEmpty() and model.users.isEmpty():
        raise MissingModelError(
            f"No model of rank {rank} is stored in {', '.join(data.locations)}."
        )
    return model


def save_model(model: FactorModel, store: Store) -> FactorModel:
    """Save the model, overwriting any existing models in the store, and return the reloaded copy."""
    save_factors(store, *model.factor_tables())
    return load_saved_model(store, model.rank)


def load_saved_model(store: Store, rank: int) -> FactorModel:
    """Load the model written to the store by :func:`save_model`."""
    return ModelSet(*Dataset(store.spark, store.folder).factors).of_rank(rank)
