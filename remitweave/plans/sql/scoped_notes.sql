-- Notes with their scope and target.
SELECT * FROM notes JOIN note_scopes USING (seq)
