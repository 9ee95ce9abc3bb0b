"""Run test modules in parallel processes, since single-threaded planning leaves cores idle in short Spark jobs."""

import multiprocessing
import os
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from queue import Empty

import pytest

# Each worker has its own Spark session, which uses roughly this many cores.
CORES_PER_WORKER = 2
MAX_WORKERS = 3


def pytest_addoption(parser: pytest.Parser) -> None:
    default_workers = (
        min(MAX_WORKERS, os.cpu_count() // CORES_PER_WORKER)
        if hasattr(os, "fork")
        else 1
    )
    parser.addoption(
        "--workers",
        type=int,
        default=default_workers,
        help="processes that share the test modules",
    )


@pytest.hookimpl(tryfirst=True)
def pytest_runtestloop(session: pytest.Session) -> bool | None:
    config = session.config
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    n_workers = min(config.getoption("workers"), len(modules))
    if (
        n_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None
    context = multiprocessing.get_context("fork")
    next_module_index = context.Value("i", 0)
    report_queue = context.Queue()
    stop_event = context.Event()

    class ReportForwarder:
        def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
            report_queue.put(
                config.hook.pytest_report_to_serializable(config=config, report=report)
            )

    def iter_worker_items() -> Iterator[pytest.Item]:
        while True:
            with next_module_index.get_lock():
                index, next_module_index.value = (
                    next_module_index.value,
                    next_module_index.value + 1,
                )
            if index >= len(modules):
                return
            yield from (item for item in modules[index] if not stop_event.is_set())

    def run_worker() -> None:
        config.pluginmanager.unregister(name="terminalreporter")
        config.pluginmanager.register(ReportForwarder())
        for item, next_item in pairwise(chain(iter_worker_items(), [None])):
            config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)

    # The base temp directory is cleared on first use, so initialize it before any worker writes to it.
    config._tmp_path_factory.getbasetemp()
    workers = [context.Process(target=run_worker) for _ in range(n_workers)]
    for worker in workers:
        worker.start()
    while any(worker.is_alive() for worker in workers) or not report_queue.empty():
        try:
            report = config.hook.pytest_report_from_serializable(
                config=config, data=report_queue.get(timeout=1)
            )
        except Empty:
            continue
        config.hook.pytest_runtest_logreport(report=report)
        if session.shouldfail:
            stop_event.set()
    if session.shouldfail or any(worker.exitcode for worker in workers):
        raise session.Failed(session.shouldfail or "A worker process died.")
    return True
