"""Naming conventions and file formats required by the union catalog."""

from dataclasses import dataclass

ADD = "ADD"
DELETE = "DELETE"
OPERATIONS = (ADD, DELETE)

# The receiver's control number prefix, file header and file name suffixes.
NUMBER_PREFIX = "(OCoLC)"
FEED_HEADER = "LSN,OCLC_Number"
FILE_SUFFIXES = {ADD: "NewOCLCRecords.csv", DELETE: "DeleteOCLCRecords.csv"}


@dataclass(frozen=True)
class FileFormat:
    """Byte order mark (BOM) and line ending options for a UTF-8 feed file."""

    byte_order_mark: bool = True
    line_end: str = "\r\n"

    def preamble(self, header: str) -> bytes:
        """Return the encoded header line, prefixed with a BOM if enabled."""
        return (header + self.line_end).encode(
            "utf-8-sig" if self.byte_order_mark else "utf-8"
        )


DEFAULT_FORMAT = FileFormat()
