SELECT quiz_id, title FROM quiz WHERE NOT list_contains(string_split(title, ' '), '')
