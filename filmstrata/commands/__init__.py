"""Job entry points. Each takes plain paths and is also exposed as a CLI subcommand."""
