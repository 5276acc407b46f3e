"""Common given names by gender and script, for finding and exchanging personal names.

Names that are mostly ordinary words (May, Will, Hope) are left out.
"""

from __future__ import annotations

FEMALE_LATIN = """
Abigail Adriana Agnes Alexandra Alice Alicia Alina Amanda Amelia Amy Ana Anastasia Andrea Angela Angelika Anita Anja Ann Anna Anne Annette Annika
Antonia Astrid Audrey Aurora Ava Barbara Beatrice Beatriz Bettina Bianca Birgit Brenda Bridget Brigitte Camille Carla Carmen Carol Carolina Caroline
Catherine Cecilia Celine Chantal Charlotte Chloe Christa Christina Christine Claire Clara Claudia Colette Concepción Consuelo Cristina Cynthia Dagmar
Daniela Deborah Delphine Denise Diana Dolores Donna Doris Dorothy Edith Eileen Elena Elisabeth Elise Elizabeth Elke Ella Ellen Elodie Emily Emma Erika
Esther Eva Evelyn Fatima Felicia Fiona Franziska Françoise Frieda Gabriela Gabriele Geneviève Gertrud Gisela Gloria Greta Gudrun Guadalupe Hannah
Hannelore Heather Heidi Heike Helen Helena Helga Hélène Hilda Ilse Inés Inge Ingrid Irene Irina Isabel Isabella Isabelle Jacqueline Jana Jane Janet
Janice Jasmin Jeanne Jennifer Jessica Joan Joanna Johanna Josefina Joyce Juana Judith Julia Juliette Karen Karin Katharina Katherine Kathleen Katja
Kelly Kerstin Kimberly Kirsten Lara Laura Lea Lena Leonie Leticia Lina Linda Lisa Lucia Lucía Lucie Luisa Magdalena Manon Manuela Margaret Margarita
Margot Maria María Marie Marina Marion Marta Martha Martina Mary Mathilde Megan Melanie Melissa Mia Michelle Miriam Mónica Monika Monique Nadia Nancy
Natalia Natalie Nathalie Nicole Nina Nora Odile Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Priya Rachel Raquel Rebecca Regina Renate Rita
Rosa Rosario Ruth Sabine Samantha Sandra Sara Sarah Sharon Shirley Silke Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stephanie Susan Susana
Susanne Svetlana Sylvie Tamara Tanja Teresa Theresa Tiffany Ulrike Ursula Ute Valentina Valérie Vanessa Vera Verónica Veronika Victoria Wendy Ximena
Yolanda Yvonne Zoe
""".split()
MALE_LATIN = """
Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfred Alfredo Ali Álvaro Andreas André Andrés Andrew Anthony
Antoine Anton Antonio Armin Arnaud Arthur Arturo Axel Benjamin Benoît Bernard Bernd Bernhard Boris Brandon Brian Bruce Bruno Carl Carlos Charles
Christophe Christopher Claude Claus Craig Daniel Darren David Dennis Derek Didier Diego Dieter Dietrich Dirk Dmitri Dominik Donald Douglas Eduardo
Edward Emil Emilio Emmanuel Enrique Eric Erich Ernst Esteban Étienne Eugene Fabian Felipe Felix Fernando Florian François Francis Francisco Franz
Frederick Friedrich Fritz Gabriel Gary Geoffrey George Georg Georges Gérard Gerhard Gilles Giovanni Gonzalo Gordon Gregory Guillaume Guillermo Günter
Günther Gustav Hans Harald Harold Harry Hassan Hector Héctor Heinrich Heinz Helmut Henri Henry Herbert Hermann Horst Howard Hugo Ian Ignacio Igor Ivan
Jack Jacob Jacques Jaime Jakob James Jan Jason Javier Jean Jeffrey Jens Jeremy Jérôme Jerry Joachim Joaquín Joe Joel Johann Johannes John Jonas
Jonathan Jorge José Joseph Joshua Juan Julian Julien Julio Jürgen Justin Karl Keith Kenneth Kevin Klaus Konrad Kurt Larry Laurent Lawrence Leon Leonard
Lorenzo Louis Luc Luca Lucas Luis Lukas Lutz Manfred Manuel Marc Marcel Marco Marcos Mario Mark Markus Martin Mateo Mathieu Matthew Matthias Maurice Max
Maximilian Michael Michel Miguel Mohamed Mohammed Moritz Nathan Nicholas Nicolas Nils Norbert Olaf Oliver Olivier Omar Oscar Otto Pablo Pascal Patrick
Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Rainer Ralf Ralph Ramón Raúl Raymond René Ricardo Richard Robert Roberto Rodrigo Roger Roland
Rolf Ronald Rudolf Russell Ryan Salvador Samuel Scott Sean Sebastian Sergio Siegfried Simon Stefan Stéphane Stephen Steven Stuart Sven Theodor Thierry
Thomas Timothy Tobias Tomás Torsten Udo Ulrich Uwe Vicente Victor Vincent Vladimir Walter Werner Wilhelm William Wolfgang Xavier Yves Zachary
""".split()
FEMALE_CYRILLIC = """
Александра Алина Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина Елена
Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья
Нина Оксана Ольга Полина Раиса Регина Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна
""".split()
MALE_CYRILLIC = """
Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Всеволод
Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил
Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав
""".split()

GIVEN = tuple(map(tuple, (FEMALE_LATIN, MALE_LATIN, FEMALE_CYRILLIC, MALE_CYRILLIC)))
