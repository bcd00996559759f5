-- uses: class_numbers
SELECT class_name, class_idx,
  array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(replace(class_name, '_', ' '), ' ')], ' ')
    AS display_name
FROM class_numbers
