"""DataFrame -> DataFrame building blocks of the frequency build and trip planner."""
