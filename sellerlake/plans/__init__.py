"""Query plans: operators wired over a landing folder, one function per report or job."""
