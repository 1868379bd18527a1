"""File-based model registry with a single active model."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quartercast.model.ensemble import TreeEnsemble, read_node_table
from quartercast.model.training import NODES_FOLDER, EpsModel
from quartercast.sources.files import OwnedFolder, SharedPath
from quartercast.sources.journal import Journal


class ModelRegistry:
    """Stores each model in its own folder and tracks the active model in a journal.

    Switching models takes a single journal write, and the previous model remains available.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, f"{path}/journal")
        self._saved: list[OwnedFolder] = []

    def version(self) -> int:
        """Return the current version, which is the number of activations so far."""
        return self._journal.latest().number

    def save(self, model: EpsModel) -> str:
        """Save a model without activating it and return its name."""
        folder = OwnedFolder(self._spark, f"{self._path}/models", "model")
        model.save(self._spark, str(folder))
        self._saved.append(folder)
        return folder.name

    def activate(self, name: str) -> int:
        """Activate a saved model and return the new version."""
        return self._record({"model": name})

    def activate_node_table(self, path: str) -> int:
        """Activate the ensemble stored in a node table and return the new version."""
        return self._record({"node_table": path})

    def overwrite(self, model: EpsModel) -> int:
        """Save and activate a model, and return the new version."""
        return self.activate(self.save(model))

    def load(self, version: int | None = None) -> TreeEnsemble:
        """Load the model for the given version, defaulting to the active model."""
        entry = self._active(version)
        if "model" in entry:
            return EpsModel.load(self._spark, self._folder(entry["model"]))
        return TreeEnsemble.from_table(
            read_node_table(self._spark, entry["node_table"])
        )

    def node_table(self) -> DataFrame:
        """Read the active model's node table, which has the ``model_nodes`` schema."""
        entry = self._active(None)
        path = (
            entry.get("node_table") or f"{self._folder(entry['model'])}/{NODES_FOLDER}"
        )
        return read_node_table(self._spark, path)

    def obsolete_folders(self, keep: Iterable[int] = ()) -> list[str]:
        """List the folders of superseded models, excluding the versions in ``keep``."""
        folders = sorted(map(self._folder, self._replaced(keep)))
        return [
            folder for folder in folders if SharedPath(self._spark, folder).exists()
        ]

    def expire(self, keep: Iterable[int] = ()) -> None:
        """Delete superseded models that were saved by this registry instance.

        Retains the previous version for rollback, the versions in ``keep`` and any model that has
        not been activated yet. Models saved by other runs are never deleted.
        """
        superseded = self._replaced([max(self.version() - 1, 0), *keep])
        for folder in [folder for folder in self._saved if folder.name in superseded]:
            folder.remove()
            self._saved.remove(folder)

    def _replaced(self, keep: Iterable[int]) -> set[str]:
        names = [
            self._journal.entry(n).content.get("model")
            for n in range(self.version() + 1)
        ]
        return set(names) - {None, names[-1], *(names[version] for version in keep)}

    def _active(self, version: int | None) -> dict[str, str]:
        content = self._journal.entry(version).content
        if not content:
            raise FileNotFoundError(f"No model has been activated at {self._path}")
        return content

    def _folder(self, name: str) -> str:
        return f"{self._path}/models/{name}"

    def _record(self, content: dict[str, str]) -> int:
        return self._journal.record(content, after=self._journal.latest()).number
