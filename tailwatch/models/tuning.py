"""Tune tree hyperparameters with cross-validated grid search."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwatch.frames import cached, run_concurrently, create_local_df
from tailwatch.models.evaluation import evaluate_on_subsets
from tailwatch.models.fitting import Cells, cells_of_subsets
from tailwatch.models.splits import train_test_split
from tailwatch.models.tree import Tree
from tailwatch.settings import FEATURE_COLUMNS, TrainingConfig, TreeSettings


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its weighted F1 on each held-out fold."""

    settings: TreeSettings
    fold_f1: tuple[float, ...]

    @property
    def mean_f1(self) -> float:
        """The mean weighted F1 across folds."""
        return sum(self.fold_f1) / len(self.fold_f1)


def fit_grid(cells: Cells, config: TrainingConfig, balanced: bool = True) -> list[Tree]:
    """Return one tree per depth and minimum node size, by pruning each size's deepest tree."""
    deepest_settings = [
        TreeSettings(max(config.max_depths), size) for size in config.min_instances
    ]
    deepest_trees = run_concurrently(
        cells.counts.sparkSession,
        lambda s: cells.fit_tree(s, balanced),
        deepest_settings,
    )
    return [
        tree.cut_back(depth)
        for depth, tree in product(config.max_depths, deepest_trees)
    ]


def _fold_training_filters(config: TrainingConfig) -> list[Column]:
    return [F.col("fold") != fold for fold in range(config.folds)]


def _evaluate_grid(
    df: DataFrame, fold_train_cells: list[Cells], config: TrainingConfig, balanced: bool
) -> list[Trial]:
    grids = run_concurrently(
        df.sparkSession, lambda c: fit_grid(c, config, balanced), fold_train_cells
    )
    candidates = [
        (tree, F.col("fold") == fold)
        for fold, grid in enumerate(grids)
        for tree in grid
    ]
    f1_by_model = dict(
        evaluate_on_subsets(df, candidates).select("model_id", "weighted_f1").collect()
    )
    scores = defaultdict(list)
    for model_id, (tree, _) in enumerate(candidates):
        scores[tree.settings].append(f1_by_model[model_id] or 0.0)
    return [Trial(settings, tuple(scores[settings])) for settings in sorted(scores)]


def cross_validate(
    df: DataFrame, config: TrainingConfig, balanced: bool = True
) -> list[Trial]:
    """Run k-fold cross-validation over the parameter grid, using the `fold` column.

    Thresholds and class weights come from the training folds only. An empty fold scores 0. The
    input is scanned five times, regardless of the number of folds and the grid size.
    """
    with cells_of_subsets(df, _fold_training_filters(config)) as fold_train_cells:
        return _evaluate_grid(df, fold_train_cells, config, balanced)


def select_best_trial(trials: list[Trial]) -> Trial:
    """Return the trial with the highest mean F1. Ties go to the smallest depth, then node size."""
    return min(trials, key=lambda trial: (-trial.mean_f1, trial.settings))


def tune_tree(
    df: DataFrame, config: TrainingConfig = TrainingConfig(), balanced: bool = True
) -> Tree:
    """Cross-validate using the `fold` column, then refit on all rows with the best settings."""
    subsets = [F.lit(True), *_fold_training_filters(config)]
    with cells_of_subsets(df, subsets) as (all_cells, *fold_train_cells):
        best_trial = select_best_trial(
            _evaluate_grid(df, fold_train_cells, config, balanced)
        )
        return all_cells.fit_tree(best_trial.settings, balanced)


def cross_validation_report(
    df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Cross-validate on the training split of usable rows and return each trial's scores."""
    with cached(
        train_test_split(df, config)[0].select(*FEATURE_COLUMNS, "label", "fold")
    ) as train_df:
        trials = cross_validate(train_df, config)
    best_trial = select_best_trial(trials)
    total_rows = df.count()
    return create_local_df(
        df.sparkSession,
        [
            (t.settings.max_depth, t.settings.min_instances, total_rows)
            + (t.fold_f1, t.mean_f1, t is best_trial)
            for t in trials
        ],
        "max_depth int, min_instances int, total_rows long,"
        " fold_f1 array<double>, mean_f1 double, is_best boolean",
    )
