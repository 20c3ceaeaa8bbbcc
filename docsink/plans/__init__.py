"""End-to-end load orchestration: options, validation, execution and reporting."""
