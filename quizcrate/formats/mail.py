"""Read and write single-attachment MIME messages as a header, Base64 lines and a closing boundary.

All Base64 lines but the last have a fixed length, so attachment chunks can be encoded or decoded independently.
"""

import base64
import io
import re
from dataclasses import dataclass
from email import message_from_string, policy
from email.utils import collapse_rfc2231_value, encode_rfc2231, formatdate
from functools import cached_property
from typing import BinaryIO

import numpy as np

BYTES_PER_LINE, LINE_LENGTH = 57, 78
# This boundary cannot occur in Base64 data.
_BOUNDARY = "=_bundle"
CLOSING_BOUNDARY = f"--{_BOUNDARY}--\r\n".encode()

# Characters with special meaning in an address list (RFC 5322, section 3.2.3).
_SPECIAL_CHARS = re.compile(r'[()<>\[\]:;\\,"]')
_DOT_ATOM = re.compile(r'[^()<>\[\]:;\\,".]+(\.[^()<>\[\]:;\\,".]+)*')
_DOMAIN_LITERAL = re.compile(r"\[[^\[\]\\]*\]")


@dataclass(frozen=True)
class MessageTemplate:
    """Sender, subject and body shared by all messages in a delivery."""

    sender: str = "exports@example.com"
    subject: str = "Your questions"
    body: str = "The attached archive holds your questions and their images.\n"

    @cached_property
    def _headers(self) -> str:
        headers = {"From": self.sender, "Subject": self.subject}
        return "".join(
            policy.SMTP.fold(*policy.SMTP.header_store_parse(*header))
            for header in headers.items()
        )

    def head(self, recipient: str, attachment_name: str, timestamp: float) -> bytes:
        """Build the message up to the attachment data. Non-ASCII recipients are written as UTF-8 (RFC 6532)."""
        lines = [
            f"To: {_quote_address(recipient)}",
            f"Date: {formatdate(timestamp, usegmt=True)}",
            "MIME-Version: 1.0",
            f'Content-Type: multipart/mixed; boundary="{_BOUNDARY}"',
            "",
            f"--{_BOUNDARY}",
            "Content-Type: text/plain; charset=utf-8",
            "Content-Transfer-Encoding: base64",
            "",
            encode_lines(self.body.encode()).decode(),
            f"--{_BOUNDARY}",
            "Content-Type: application/zip",
            "Content-Transfer-Encoding: base64",
            f"Content-Disposition: attachment; filename*={encode_rfc2231(attachment_name, 'utf-8')}",
            "",
        ]
        return (self._headers + "".join(f"{line}\r\n" for line in lines)).encode()


DEFAULT_MESSAGE_TEMPLATE = MessageTemplate()


def encode_lines(data: bytes) -> bytes:
    encoded = base64.b64encode(data)
    width = LINE_LENGTH - 2
    lines = np.empty((len(encoded) // width, LINE_LENGTH), np.uint8)
    lines[:, :width] = np.frombuffer(encoded, np.uint8, len(lines) * width).reshape(
        -1, width
    )
    lines[:, width:] = tuple(b"\r\n")
    remainder = encoded[len(lines) * width :]
    return lines.tobytes() + (remainder and remainder + b"\r\n")


class Attachment(io.RawIOBase):
    """Seekable reader that decodes an open message's attachment on demand. Closing it also closes the message."""

    def __init__(self, message: BinaryIO) -> None:
        self._message, self._position = message, 0
        self._start = len(_read_header_bytes(message))
        self._end = message.seek(0, io.SEEK_END) - len(CLOSING_BOUNDARY)
        last_line = max(self._end - self._start - 1, 0) // LINE_LENGTH
        self._size = last_line * BYTES_PER_LINE + len(
            self._decode(last_line, last_line + 1)
        )

    def _decode(self, first_line: int, stop_line: int) -> bytes:
        start = self._message.seek(self._start + first_line * LINE_LENGTH)
        return base64.b64decode(
            self._message.read(
                min((stop_line - first_line) * LINE_LENGTH, self._end - start)
            )
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("cannot seek before the attachment's start")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        length = max(min(len(buffer), self._size - self._position), 0)
        if length:
            first_line, offset = divmod(self._position, BYTES_PER_LINE)
            self._position += length
            buffer[:length] = self._decode(
                first_line, -(-self._position // BYTES_PER_LINE)
            )[offset : offset + length]
        return length

    def close(self) -> None:
        self._message.close()
        super().close()


def read_header(message: BinaryIO) -> tuple[str, str, int]:
    """Return the message's recipient, attachment file name and attachment data offset."""
    header = _read_header_bytes(message)
    parsed = message_from_string((header + CLOSING_BOUNDARY).decode())
    filename = parsed.get_payload(1).get_param("filename", header="Content-Disposition")
    return _unquote_address(parsed["To"]), collapse_rfc2231_value(filename), len(header)


def _read_header_bytes(message: BinaryIO) -> bytes:
    header = b""
    for line in message:
        header += line
        if line.startswith(b"Content-Disposition: attachment"):
            return header + message.readline()
    raise ValueError("the message has no attachment")


def _quote_address(address: str) -> str:
    """Quote ``local@domain`` so that special characters cannot start a comment or a second recipient."""
    local, domain = address.split("@")
    if not _DOT_ATOM.fullmatch(local):
        local = '"' + _SPECIAL_CHARS.sub(r"\\\g<0>", local) + '"'
    if _SPECIAL_CHARS.search(domain) and not _DOMAIN_LITERAL.fullmatch(domain):
        domain = "[" + _SPECIAL_CHARS.sub(r"\\\g<0>", domain) + "]"
    return f"{local}@{domain}"


def _unquote_address(quoted: str) -> str:
    return "@".join(
        (
            re.sub(r"\\(.)", r"\1", part[1:-1])
            if part.startswith('"') or "\\" in part
            else part
        )
        for part in quoted.split("@")
    )
