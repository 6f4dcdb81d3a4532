"""Scan the pickles in a zipped checkpoint. Members are streamed, never unpickled, executed or extracted to disk."""

import lzma
import zipfile
import zlib
from dataclasses import dataclass, field
from typing import BinaryIO

from assayhouse.operators.audit.pickles import extract_pickle_imports

# Suffixes of the files that are loaded by unpickling.
PICKLE_SUFFIXES = (".bin", ".pt", ".pkl")
# A crafted archive can contain itself (a zip quine), so archives nested deeper than this count as unreadable.
MAX_NESTING_DEPTH = 32
_ZIP_MAGIC = b"PK"
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


@dataclass
class InspectionResult:
    """Scan results for one file. ``n_members`` counts an archive's top-level members and is None for other files."""

    n_members: int | None = None
    n_scanned: int = 0
    n_unreadable: int = 0
    imports: set[tuple[str, str]] = field(default_factory=set)

    def add_pickle(self, imports: set[tuple[str, str]] | None) -> None:
        """Record the result of ``extract_pickle_imports`` for one pickle. None means it was unreadable."""
        self.n_scanned += 1
        self.n_unreadable += imports is None
        self.imports |= imports or set()


def inspect_file(stream: BinaryIO, open_archives: bool) -> InspectionResult:
    """Scan a file as a single pickle, or member by member if it is a zip archive and ``open_archives`` is set."""
    result = InspectionResult()
    result.n_members = _inspect_recursive(
        stream, result, MAX_NESTING_DEPTH if open_archives else 0
    )
    return result


def has_zip_magic(stream: BinaryIO) -> bool:
    """Return whether the stream starts with the zip magic bytes, leaving it rewound to the start."""
    magic = stream.read(len(_ZIP_MAGIC))
    stream.seek(0)
    return magic == _ZIP_MAGIC


def _inspect_recursive(
    stream: BinaryIO, result: InspectionResult, remaining_depth: int
) -> int | None:
    archive = _try_open_zip(stream) if remaining_depth else None
    if archive is None:
        stream.seek(0)
        result.add_pickle(extract_pickle_imports(stream))
        return None
    with archive:
        for member in archive.infolist():
            if member.filename.endswith(PICKLE_SUFFIXES):
                try:
                    with archive.open(member) as member_stream:
                        _inspect_recursive(member_stream, result, remaining_depth - 1)
                except _CORRUPTION_ERRORS:
                    result.add_pickle(None)
        return len(archive.infolist())


def _try_open_zip(stream: BinaryIO) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(stream) if has_zip_magic(stream) else None
    except _CORRUPTION_ERRORS:
        return None
