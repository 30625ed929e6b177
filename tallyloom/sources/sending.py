"""Send a task's requests in batches, bisecting failed batches to isolate the failing requests."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple


class Request(NamedTuple):
    key: str
    body: str
    lane: str | None = None
    has_failed: bool = False


class Batch(dict[str, str]):
    """An ordered mapping of request keys to bodies. ``lanes`` maps each key to its destination."""

    def __init__(self, requests: Sequence[Request]):
        super().__init__((request.key, request.body) for request in requests)
        self.lanes = {request.key: request.lane for request in requests}


# Sends one batch and raises unless it is fully accepted. An optional ``batch_size`` attribute caps the batch size.
Transport = Callable[[Batch], None]


class Refusal(Exception):
    """Raised by a transport when a healthy receiver rejects a batch. It need not identify the offending request."""


class Outcome(NamedTuple):
    """The result of a request. Failures include the lane and body along with the ``error``."""

    request_key: str
    error: str | None = None
    refused: bool = False
    lane: str | None = None
    body: str | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and circuit breaker settings for errors other than ``Refusal``.

    A single-request batch gets up to ``attempts`` tries, with exponential backoff starting at ``pause`` seconds. After
    ``outage_after`` consecutive new requests fail this way, the receiver is considered down and the rest stay pending.
    """

    attempts: int = 3
    pause: float = 0.1
    outage_after: int = 8


class Sender:
    """Sends requests presorted by lane and sequence. With ``in_order``, a failure blocks the rest of its lane."""

    def __init__(
        self,
        transport: Transport,
        batch_size: int,
        in_order: bool,
        retry_policy: RetryPolicy,
    ):
        self._transport = transport
        self._batch_size = min(batch_size, getattr(transport, "batch_size", batch_size))
        self._in_order = in_order
        self._patience = retry_policy
        self._halted_lane: tuple[str | None, ...] = ()
        self._unanswered = 0

    def send(self, requests: Iterable[Request]) -> Iterator[Outcome]:
        """Send requests and yield an outcome for each one attempted. Failure state persists across calls.

        Previously failed requests are sent individually so that they cannot fail another batch. In unordered mode,
        each batch is limited to a single lane.
        """

        def get_batch_key(request: Request) -> tuple:
            return (
                request.has_failed and request.key,
                not self._in_order and request.lane,
            )

        for _, group in groupby(requests, get_batch_key):
            while batch := list(islice(group, self._batch_size)):
                yield from self._settle(batch)

    def _settle(self, requests: Sequence[Request]) -> Iterator[Outcome]:
        pending = [
            request for request in requests if request.lane not in self._halted_lane
        ]
        if not pending or self._unanswered >= self._patience.outage_after:
            return
        error = self._attempt(
            pending, self._patience.attempts if len(pending) == 1 else 1
        )
        if error is None:
            yield from (Outcome(request.key) for request in pending)
        elif len(pending) > 1:
            yield from self._settle(pending[: len(pending) // 2])
            yield from self._settle(pending[len(pending) // 2 :])
        else:
            (failed_request,), refused = pending, isinstance(error, Refusal)
            self._halted_lane = (failed_request.lane,) if self._in_order else ()
            # Repeat failures do not indicate an outage. Counting them could stop every run at the same point.
            self._unanswered += not (refused or failed_request.has_failed)
            yield Outcome(
                failed_request.key,
                f"{type(error).__name__}: {error}",
                refused,
                failed_request.lane,
                failed_request.body,
            )

    def _attempt(
        self, requests: Sequence[Request], max_attempts: int, retry_count: int = 0
    ) -> Exception | None:
        try:
            self._transport(Batch(requests))
        except Refusal as refusal:
            self._unanswered = 0
            return refusal
        except Exception as error:
            if retry_count + 1 >= max_attempts:
                return error
            time.sleep(self._patience.pause * 2**retry_count)
            return self._attempt(requests, max_attempts, retry_count + 1)
        self._unanswered = 0
        return None
