"""Streaming jobs that update warehouse tables as new files arrive.

Order lines and their corrections can arrive months late, so these jobs set no watermark and never
drop late data. Each job stores its checkpoint alongside its tables and resumes from it on restart.
"""
