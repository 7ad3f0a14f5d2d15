"""End-to-end jobs over a folder of input tables.

Each public function takes a session and the folder holding the input tables
(``trip_messages``, ``weather_messages``, ``weather_responses``,
``trip_records``, ``zones``, ``zone_snapshots``) and returns a DataFrame.
Jobs that write tables do so under a fresh run folder from
``stormfare.session.new_run_folder`` and return what they wrote, read back.
"""
