"""The league reports, composed from the operators, and the stage jobs."""
