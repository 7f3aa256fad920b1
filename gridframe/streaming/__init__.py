"""Structured Streaming jobs that incrementally update warehouse tables as source files arrive.

Each job processes all available input in micro-batches and stops; the next call with the same warehouse resumes from
its checkpoint. Every batch is applied idempotently and independently of arrival order, so a streaming job produces
the same table as the equivalent batch job.
"""
