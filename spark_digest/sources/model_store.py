"""Model persistence. A model is a folder of Parquet tables plus a manifest that is written last.

An interrupted save leaves no manifest, so readers ignore it and the save can be retried. Published
models are immutable, so a derived version can share its parent's tables. Loading a derived version
and saving it again produces a self-contained copy.
"""

import json
import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spark_digest.model import IdfModel, Lexicon, TextSettings
from spark_digest.operators.counting import merge_counts
from spark_digest.plans.concurrency import run_concurrently
from spark_digest.sources import filesystem

MANIFEST = "model.json"
_FORMAT_VERSION = 2


class ModelNotFoundError(FileNotFoundError):
    """Raised when no published model exists at the given path."""


class ModelFolder:
    """A single model version, published or in progress, with access to its tables by name."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict) -> None:
        self.spark = spark
        self.path = path
        self._manifest = manifest

    @classmethod
    def create(
        cls, spark: SparkSession, models_folder: str, version: str | None = None
    ) -> "ModelFolder":
        """Create a version. Its name defaults to the UTC timestamp, ``:`` replaced by ``-``."""
        version = version or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H-%M-%S.%f")
        path = f"{models_folder}/{version}"
        if filesystem.exists(spark, f"{path}/{MANIFEST}"):
            raise FileExistsError(f"There is a model at {path} already")
        return cls(spark, path, {"format_version": _FORMAT_VERSION, "tables": {}})

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ModelFolder":
        """Open the published version at ``path``."""
        if not filesystem.exists(spark, f"{path}/{MANIFEST}"):
            raise ModelNotFoundError(f"There is no saved model at {path}")
        manifest = json.loads(filesystem.read_text(spark, f"{path}/{MANIFEST}"))
        if manifest["format_version"] > _FORMAT_VERSION:
            raise ValueError(
                f"The model at {path} has unknown format {manifest['format_version']}"
            )
        return cls(spark, path.rstrip("/"), manifest)

    def successor(self, version: str) -> "ModelFolder":
        """Create a sibling version that references this version's tables without copying them."""
        models_folder, current_version = posixpath.split(self.path)
        successor = ModelFolder.create(self.spark, models_folder, version)
        for name, entry in self._manifest["tables"].items():
            parts = [
                posixpath.normpath(f"../{current_version}/{part}")
                for part in self.parts(name)
            ]
            successor._record(name, parts, entry["schema"])
        return successor

    def parts(self, name: str) -> list[str]:
        """Return a table's data folders, relative to this version's folder."""
        entry = self._manifest["tables"].get(name)
        return [*entry.get("earlier", []), entry["folder"]] if entry else []

    def read(self, name: str, newest_only: bool = False) -> DataFrame | None:
        """Read a table, or only its latest part. Return None if the table does not exist."""
        parts = self.parts(name)[-1:] if newest_only else self.parts(name)
        if not parts:
            return None
        paths = [filesystem.escape_glob(f"{self.path}/{part}") for part in parts]
        return self.spark.read.schema(self._manifest["tables"][name]["schema"]).parquet(
            *paths
        )

    def write(
        self, tables: Mapping[str, DataFrame | None], append: bool = False
    ) -> None:
        """Write tables concurrently, either as new tables or by appending to existing ones."""

        def write_table(name: str) -> None:
            part = f"{name}-{uuid.uuid4().hex}"
            prior_parts = self.parts(name) if append else []
            tables[name].write.parquet(f"{self.path}/{part}")
            self._record(name, [*prior_parts, part], tables[name].schema.toDDL())

        run_concurrently(
            write_table,
            [name for name in tables if tables[name] is not None],
            self.spark,
        )

    def publish(
        self,
        settings: TextSettings,
        scope: tuple[str, ...] = (),
        options: dict | None = None,
    ) -> None:
        """Write the manifest, which makes the version visible to readers."""
        self._manifest |= {
            "settings": asdict(settings),
            "scope": scope,
            "options": options,
        }
        content = json.dumps(self._manifest, indent=2)
        filesystem.create_text_file(self.spark, f"{self.path}/{MANIFEST}", content)

    @property
    def settings(self) -> TextSettings:
        """The text settings of a published version."""
        items = self._manifest["settings"].items()
        return TextSettings(
            **{name: tuple(v) if isinstance(v, list) else v for name, v in items}
        )

    @property
    def options(self) -> dict | None:
        """The training options of a published version, or None if they were not recorded."""
        return self._manifest.get("options")

    def model(self) -> IdfModel:
        """Load the model from a published version."""
        lexicon = Lexicon(
            self.read("stop_words"), self.read("lemma_forms"), self.settings
        )
        counts = self.read("counts")
        if len(self.parts("counts")) > 1:
            counts = merge_counts(counts)
        return IdfModel(
            self.read("terms"), lexicon, tuple(self._manifest["scope"]), counts
        )

    def _record(self, name: str, parts: list[str], schema: str) -> None:
        *prior_parts, folder = parts
        self._manifest["tables"][name] = {
            "folder": folder,
            "earlier": prior_parts,
            "schema": schema,
        }


def lexicon_tables(lexicon: Lexicon) -> dict[str, DataFrame | None]:
    """Return a lexicon's DataFrames, keyed by their table names in a saved model."""
    return {"stop_words": lexicon.stop_words, "lemma_forms": lexicon.lemma_forms}


def save_model(model: IdfModel, models_folder: str, version: str | None = None) -> str:
    """Save a model's weights, stop words, lemma dictionary and text settings, and return the path.

    The model is written to a subfolder named ``version``, which defaults to the current UTC
    timestamp with ``:`` replaced by ``-``. Raises ``FileExistsError`` if the version exists.
    """
    model_folder = ModelFolder.create(model.terms.sparkSession, models_folder, version)
    model_folder.write(
        {"terms": model.terms, "counts": model.counts} | lexicon_tables(model.lexicon)
    )
    model_folder.publish(model.lexicon.settings, model.scope)
    return model_folder.path


def load_model(spark: SparkSession, path: str) -> IdfModel:
    """Load a model along with the lexicon and text settings it was trained with."""
    return ModelFolder.open(spark, path).model()


def list_model_versions(spark: SparkSession, models_folder: str) -> list[str]:
    """List the published versions in a folder, sorted by name (oldest first for default names)."""
    return filesystem.list_subfolders_containing(spark, models_folder, MANIFEST)


def load_latest_model(spark: SparkSession, models_folder: str) -> IdfModel:
    """Load the last version returned by :func:`list_model_versions`."""
    versions = list_model_versions(spark, models_folder)
    if not versions:
        raise ModelNotFoundError(f"There is no saved model in {models_folder}")
    return load_model(spark, f"{models_folder}/{versions[-1]}")
