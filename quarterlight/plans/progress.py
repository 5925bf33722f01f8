"""Track which run built each output. The run ID is committed atomically with the output, so resuming is safe."""

from quarterlight.sources.store import Store

# A caller-supplied name, or the store version of the raw tables that were read. None disables resuming.
RunId = str | int | None


def build_run_metadata(run_id: RunId, *outputs: str) -> dict[str, RunId]:
    """Build the commit metadata that marks the outputs as built by this run."""
    return {f"built.{output}": run_id for output in outputs}


def get_last_run(store: Store, output: str) -> RunId:
    """Return the ID of the run that built the stored version of an output."""
    return store.note(f"built.{output}")


def is_finished(store: Store, output: str, run_id: RunId) -> bool:
    """Return whether the given run has already built the output."""
    return run_id is not None and get_last_run(store, output) == run_id
