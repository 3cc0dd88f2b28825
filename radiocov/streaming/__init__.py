"""Structured Streaming jobs and live views.

Each job takes a streaming DataFrame and returns a writer, so the caller sets the trigger and calls
``start()``. Reports can arrive days late and must not be dropped. Most aggregates are therefore
stored in warehouse tables, where a micro-batch rewrites only the affected hours or days. ``hours``
emits final results instead: a watermark closes its windows, and late rows are stored separately.
"""
