"""Runnable jobs: each takes a session and the folder of raw extracts and
returns its result DataFrame (writing tables first where the job persists
state)."""
