"""Command line: ``python -m lifeboat <command> ...`` (or through spark-submit).

Commands:

* ``train --recipe GBT --train PATH --model OUT``: fit a recipe on labelled
  passengers (key-hash 70/30 split), print hold-out metrics, save the model.
  Several names (``--recipe GBT,Logistic``) are fitted as one pipeline, whose
  prediction is the last one's.
* ``stack --train PATH --model OUT``: fit the three base recipes and the
  stacked perceptron; print the hold-out report; save everything under OUT.
* ``predict --model PATH --score PATH --out DIR``: score unlabelled
  passengers with a saved model (or stack) and write the submission folder.
* ``glm --train PATH --score PATH --out DIR``: the v1 job.

Input paths ending in ``.csv`` (or folders given with ``--csv``) are read as
passenger CSV, with ``--null-value`` (such as ``NA``) as a missing value;
anything else as parquet.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from lifeboat.plans.glm_jobs import run_glm_baseline
from lifeboat.plans.training_jobs import export_predictions, train_and_evaluate_rows, train_several_rows, train_stack
from lifeboat.schemas import PASSENGER_SCORE, PASSENGER_TRAIN
from lifeboat.sources.csv_files import read_passengers_csv


def _read(spark: SparkSession, path: str, labelled: bool, args: argparse.Namespace) -> DataFrame:
    if args.csv or path.endswith(".csv"):
        return read_passengers_csv(spark, path, labelled=labelled, null_value=args.null_value)
    return spark.read.schema(PASSENGER_TRAIN if labelled else PASSENGER_SCORE).parquet(path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lifeboat")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("train")
    t.add_argument("--recipe", required=True)
    t.add_argument("--train", required=True)
    t.add_argument("--model", required=True)
    s = sub.add_parser("stack")
    s.add_argument("--train", required=True)
    s.add_argument("--model", required=True)
    p = sub.add_parser("predict")
    p.add_argument("--model", required=True)
    p.add_argument("--score", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--prediction-col", default=None)
    g = sub.add_parser("glm")
    g.add_argument("--train", required=True)
    g.add_argument("--score", required=True)
    g.add_argument("--out", required=True)
    for q in (t, s, p, g):
        q.add_argument("--csv", action="store_true", help="read inputs as passenger CSV")
        q.add_argument("--null-value", default="", help="text that stands for a missing value in CSV inputs")
        q.add_argument("--ui", action="store_true", help="start the Spark web UI")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"lifeboat-{args.command}")
    spark = builder.config("spark.ui.enabled", str(args.ui).lower()).getOrCreate()
    if args.command == "train":
        raw, names = _read(spark, args.train, True, args), args.recipe.split(",")
        _, row = train_several_rows(raw, names, args.model) if names[1:] else train_and_evaluate_rows(raw, names[0], args.model)
        print(dict(zip(["recipe", "n_train", "n_test", "accuracy", "precision", "recall", "f1"], row)))
    elif args.command == "stack":
        run = train_stack(_read(spark, args.train, True, args), args.model)
        spark.read.parquet(os.path.join(run.folder, "report")).show(truncate=False)
    elif args.command == "predict":
        export_predictions(args.model, _read(spark, args.score, False, args), args.out, args.prediction_col)
    elif args.command == "glm":
        train = _read(spark, args.train, True, args)
        acc, path = run_glm_baseline(train, _read(spark, args.score, False, args), args.out)
        print(f"training accuracy {acc}; predictions in {path}")


if __name__ == "__main__":
    main()
