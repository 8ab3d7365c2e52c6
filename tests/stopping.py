"""Test helpers for simulating a crash at a table commit and asserting that files are not read."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from arenalake.locations import Location


@contextmanager
def stopped_at(table_dir: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a commit to the table and expect the block to raise it.

    With `after_commit`, the commit log entry is written but none of its renames have been applied.
    """
    publish_text = Location.publish_text
    table_path = Path(table_dir)

    def publish_or_fail(location: Location, text: str) -> None:
        is_target = location.path.startswith(
            f"{table_path.parent}/_tables/{table_path.name}/notes/"
        )
        if after_commit or not is_target:
            publish_text(location, text)
        if is_target:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any attempt to load them inside the block fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"unreadable")
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)
