"""Calling a rewriter from inside a task: one call at a time, each with a deadline and a key."""

from __future__ import annotations

import hashlib
import json
import multiprocessing
import os
import signal
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from multiprocessing.connection import Connection
from typing import NamedTuple

# Takes a `Call` and returns replies in any order, each a (key, explanation) pair or a mapping with
# those two members.
Rewriter = Callable[[list[dict[str, str]]], Iterable]

_GRACE_SECONDS = 1.0


class Call(list):
    """The requests of one call, as a list."""

    @property
    def idempotency_key(self) -> str:
        """A digest of the requests, by which a service can tell a call that it has had."""
        return hashlib.sha256(json.dumps(self, sort_keys=True).encode()).hexdigest()


class Outcome(NamedTuple):
    """The last well-formed reply for each key of a call, or the `error` with which it failed."""

    replies: dict[str, str]
    error: str | None = None


class Caller:
    """A `with` block in which a task makes its calls.

    A thread cannot be stopped, so calls that hang would pile up in threads. The rewriter runs in a
    forked process instead. When a call takes too long, that is ended with its connections and the
    programs that it started. So a task never has more than one call in flight, and leaves none
    behind. Whatever the rewriter keeps in memory lasts from call to call until then.
    """

    def __init__(self, rewriter: Rewriter, timeout: float):
        self._rewriter = rewriter
        self._timeout = timeout
        self._process = None

    def __enter__(self) -> Caller:
        return self

    def __exit__(self, *_) -> None:
        self._end_process()

    def ask(self, requests: list[dict[str, str]]) -> Outcome:
        """Make one call. A reply cannot speak for a case outside it."""
        if self._process is None:
            self._start_process()
        try:
            self._line.send(requests)
            if self._line.poll(self._timeout):
                return Outcome(*self._line.recv())
            error = TimeoutError.__name__
        except (EOFError, OSError):
            error = "the rewriter's process ended"
        self._end_process()
        return Outcome({}, error)

    def _start_process(self) -> None:
        forking = multiprocessing.get_context("fork")
        self._line, far_end = forking.Pipe()
        self._process = forking.Process(target=self._answer_calls, args=[far_end])
        self._process.start()
        os.setpgid(self._process.pid, self._process.pid)
        far_end.close()

    def _end_process(self) -> None:
        if self._process is not None:
            with suppress(ProcessLookupError, PermissionError):
                os.killpg(self._process.pid, signal.SIGKILL)
            self._process.join()
            self._line.close()
            self._process = None

    def _answer_calls(self, line: Connection) -> None:
        """If the task itself is killed, the closed line or the timer ends this process too."""
        self._line.close()
        signal.signal(signal.SIGALRM, signal.SIG_DFL)
        while True:
            call = Call(line.recv())
            signal.setitimer(signal.ITIMER_REAL, self._timeout + _GRACE_SECONDS)
            outcome = _try_call(self._rewriter, call)
            signal.setitimer(signal.ITIMER_REAL, 0)
            line.send(tuple(outcome))


def _try_call(rewriter: Rewriter, call: Call) -> Outcome:
    asked = {request["key"] for request in call}
    try:
        replies = {
            str(key): _sanitize_utf8(text)
            for key, text in map(_key_and_text, rewriter(call))
            if isinstance(key, str) and isinstance(text, str) and key in asked
        }
    except Exception as error:
        return Outcome({}, _sanitize_utf8(str(error) or type(error).__name__))
    return Outcome(replies)


def _key_and_text(reply: object) -> tuple:
    if isinstance(reply, Mapping):
        return reply.get("key"), reply.get("explanation")
    return (
        tuple(reply)
        if isinstance(reply, (tuple, list)) and len(reply) == 2
        else (None, None)
    )


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()
