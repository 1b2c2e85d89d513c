"""Work planning: the scope of a request, the races and files it requires, and what is still missing."""
