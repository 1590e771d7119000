"""Helpers for declaring CLI commands alongside their handlers."""

import signal
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Event

from pyspark.sql import SparkSession

Option = tuple[str, dict]
CommandHandler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its handler's name and docstring."""

    run: CommandHandler
    options: tuple[Option, ...]

    def add_to(self, subparsers) -> None:
        """Register this command as an argparse subparser."""
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=self.run)
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)


def command(
    registry: list[Command], *options: Option
) -> Callable[[CommandHandler], CommandHandler]:
    """Return a decorator that registers a handler in ``registry`` as a command with the given options."""

    def register(handler: CommandHandler) -> CommandHandler:
        registry.append(Command(handler, options))
        return handler

    return register


def required_option(flag: str, description: str, **kwargs) -> Option:
    """Define a required CLI option."""
    return flag, {"help": description, "required": True, **kwargs}


def optional_option(flag: str, description: str, **kwargs) -> Option:
    """Define an optional CLI option, appending any default to its help text."""
    return flag, {
        "help": description
        + (" (default: %(default)s)" if "default" in kwargs else ""),
        **kwargs,
    }


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta, for use as an argparse ``type``."""
    return timedelta(seconds=float(text))


@contextmanager
def stop_request() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so long-running commands can shut down gracefully."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


WIND_FACTOR_OPTION = optional_option(
    "--wind-factor",
    "multiplies wind for the model; 3.6 turns m/s into km/h",
    type=float,
    default=1,
)
