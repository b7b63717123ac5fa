"""Signal handling for graceful shutdown of streaming jobs."""

from __future__ import annotations

import signal
import threading
from contextlib import ExitStack

from changefeed.streaming.runner import StreamJob


def run_until_interrupted(job: StreamJob) -> None:
    """Run a streaming job until it terminates or the process receives SIGINT or SIGTERM."""
    stop_event = threading.Event()
    with ExitStack() as stack:
        for signum in (signal.SIGINT, signal.SIGTERM):
            previous_handler = signal.signal(signum, lambda *_: stop_event.set())
            stack.callback(signal.signal, signum, previous_handler)
        job.run(stop_event)
